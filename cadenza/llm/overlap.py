"""Passages that documents share with a benchmark, found by winnowed hashes of word runs."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import checkpointed

#: Every shared passage of SPAN words is found.  Hashes cover GRAM words; of those in a passage the least is kept.
SPAN, GRAM = 10, 5
#: Bits of the filter that drops hashes which no item has: 2 MB, whatever the size of the benchmark.
FILTER_BITS = 24
#: Bytes as they count in words: digits, a-z and all beyond ASCII stay, A-Z become small, others part words.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SPANS = "array<struct<hash: long, span: binary, size: int, starts: array<int>>>"
SPANS_ARROW = pa.list_(pa.struct([("hash", pa.int64()), ("span", pa.binary()), ("size", pa.int32()), ("starts", pa.list_(pa.int32()))]))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(LETTERS).split()


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash for every run of `size` words."""
    mixed = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def fingerprints(found: list[bytes], size: int) -> np.ndarray:
    """The hash kept for each passage of `size` words, by where it begins.

    A passage of SPAN words keeps the least hash of its runs of GRAM words, a shorter one that of itself.
    """
    if len(found) < size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(crc32, found), np.uint64, len(found))
    grams = _gram_hashes(hashes, min(size, GRAM) if size == SPAN else size)
    kept = grams[: len(found) - size + 1].copy()
    for k in range(1, len(grams) - len(kept) + 1):
        np.minimum(kept, grams[k : k + len(kept)], out=kept)
    return kept


def _spans(found: list[bytes], starts: np.ndarray, hashes: np.ndarray, size: int) -> list[dict]:
    """Each different passage once, with all its places."""
    spans: dict[bytes, dict] = {}
    for start, value in zip(starts.tolist(), hashes[starts].view(np.int64).tolist()):
        span = b" ".join(found[start : start + size])
        spans.setdefault(span, {"hash": value, "span": span, "size": size, "starts": []})["starts"].append(start)
    return list(spans.values())


def item_spans(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, hash, span, size): all passages of SPAN words in every item; a shorter item is one passage."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            found = words(text.as_py())
            size = min(SPAN, len(found))
            hashes = fingerprints(found, size) if size else np.empty(0, np.uint64)
            rows.append(_spans(found, np.arange(len(hashes)), hashes, size))
        return pa.array(rows, SPANS_ARROW)

    return items.select(F.col(id_col).alias("item"), F.explode(spans(text_col)).alias("s")).select("item", "s.hash", "s.span", "s.size")


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for every value that the first FILTER_BITS bits of a hash can have, set if some hash has it."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    parts = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for part, bits in parts.collect():
        at = (part - 1) * len(bits)
        table[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _possible(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where hashes stand that an item may have."""
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def scanned(texts: DataFrame, text_col: str, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """`texts` with n_words and spans: the passages of the given sizes whose hash an item may have."""

    @F.arrow_udf(f"n_words: long, spans: {SPANS}")
    def scan(column: pa.Array) -> pa.Array:
        counts, rows = [], []
        for text in column.cast(pa.binary()):
            found = words(text.as_py())
            spans = []
            for size in sizes:
                hashes = fingerprints(found, size)
                if len(at := _possible(hashes, table)):
                    spans += _spans(found, at, hashes, size)
            counts.append(len(found))
            rows.append(spans)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(rows, SPANS_ARROW)], ["n_words", "spans"])

    return texts.withColumn("_scan", scan(text_col)).select(*(c for c in texts.columns if c != text_col), "_scan.*")


def _united(spans: pa.Array) -> pa.Array:
    """Ranges of words that each row's spans (size, starts) cover together."""
    rows = []
    for row in spans.to_pylist():
        start = np.concatenate([np.asarray(s["starts"], np.int64) for s in row])
        end = start + np.repeat([s["size"] for s in row], [len(s["starts"]) for s in row])
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
        rows.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), reach[np.r_[new[1:], len(start)] - 1].tolist())])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def shared_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, ranges, items) for every row of `docs`: which of its words stand in passages of an item.

    Words are runs of letters and digits; case of A-Z doesn't count.  A passage is SPAN words in a
    row, or a whole item that has fewer.  ranges are (start, end) in words from 0, apart and in
    order; items are the ids of those whose passages occur, as sorted strings.

    Each passage keeps the least hash of its short word runs.  Documents and items that share a
    passage share that hash, so they meet in a join on it; the passage around it must then be the
    same word for word.  What no item can have is dropped in the scan, by a filter of fixed size.

    A null or wordless text has no words, and a wordless item no passages.  Repeated rows and null
    ids give a row each; items with a null id mark words but aren't listed.  Other columns are ignored.
    """
    spans = checkpointed(item_spans(items, item_col, item_text_col).distinct())
    sizes = sorted(r.size for r in spans.select("size").distinct().collect())  # SPAN at most
    united = F.arrow_udf(_united, "array<struct<start: int, end: int>>")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    rows = checkpointed(scanned(texts, "text", _filter(spans), sizes))
    hits = (
        rows.select("row", F.explode("spans").alias("s")).select("row", "s.*")
        .join(spans.drop("size"), ["hash", "span"])
        .groupBy("row").agg(F.collect_set(F.struct("size", "starts")).alias("spans"), F.collect_set(F.col("item").cast("string")).alias("items"))
        .select("row", united("spans").alias("ranges"), F.array_sort("items").alias("items"))
    )
    empty = lambda kind: F.array().cast(kind)
    return rows.drop("spans").join(hits, "row", "left").select(
        "doc_id", "n_words", F.coalesce("ranges", empty("array<struct<start: int, end: int>>")).alias("ranges"),
        F.coalesce("items", empty("array<string>")).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return shared_passages(docs, items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"),
    )
