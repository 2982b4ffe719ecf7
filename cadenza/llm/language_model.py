"""Stupid-backoff scores of texts under word-pair counts of the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cadenza.llm.text import whole, words

#: Each step down to a shorter n-gram costs this factor.
BACKOFF = 0.4
#: About how much room the word hashes of a block take; looking it up takes some ten times as much.
BLOCK_BYTES = 12 << 20
ROWS_TOGETHER = 500
#: Words and pairs are dealt by the first bits of their hashes, to 2 ** SHARE_BITS shares.
SHARE_BITS = 10
#: Stands among the hashes for any word; its count is that of all words.
ANY = np.uint64(0)
ASKED = "block long, share int, grams binary, counts binary"


def packed_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of about `block_bytes`: a hash that names it, and its rows, compressed."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
            for batch in held:
                stream.write_batch(batch)
        data = sink.getvalue().to_pybytes()
        return pa.record_batch({"block": pa.array([xxhash.xxh64_intdigest(data) >> 1], pa.int64()), "packed": pa.array([data], pa.binary())})

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def unpacked(block: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in block["packed"])


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in compressed blocks of about BLOCK_BYTES."""
    return packed_blocks((b.slice(i, ROWS_TOGETHER) for b in batches for i in range(0, b.num_rows, ROWS_TOGETHER)), BLOCK_BYTES)


def grams(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has, then for every word its hash and that of the pair it ends.

    The first word of a text ends no pair and has ANY there.
    """
    sizes = pc.list_value_length(texts["words"]).to_numpy().astype(np.int64)
    word = pc.list_flatten(texts["words"]).to_numpy().view(np.uint64)
    pair = np.empty_like(word)
    pair[1:] = word[:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:]
    pair[(np.cumsum(sizes) - sizes)[sizes > 0]] = ANY
    return sizes, word, pair


def asked(counting: bool) -> Callable[[pa.Table], pa.Table]:
    """For a block of texts: its distinct words and pairs, and how often each stands there if that counts."""

    def ask(block: pa.Table) -> pa.Table:
        _, word, pair = grams(unpacked(block))
        found, counts = np.unique(np.concatenate([word, pair]), return_counts=True)
        counts[found == ANY] = len(word)
        cuts = np.searchsorted(found >> np.uint64(64 - SHARE_BITS), np.arange(2**SHARE_BITS + 1, dtype=np.uint64))
        shares = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[s], cuts[s + 1]) for s in shares]
        return pa.table({
            "block": pa.repeat(block["block"][0], len(shares)), "share": pa.array(shares, pa.int32()),
            "grams": pa.array([found[p].tobytes() for p in parts], pa.binary()),
            "counts": pa.array([zlib.compress((counts[p] * counting).tobytes(), 1) for p in parts], pa.binary()),
        })

    return ask


def answered(share: pa.Table) -> pa.Table:
    """Each block's words and pairs of one share with their counts in all blocks."""
    held = [np.frombuffer(g.as_buffer(), np.uint64) for g in share["grams"]]
    counts = np.concatenate([np.frombuffer(zlib.decompress(c.as_buffer()), np.int64) for c in share["counts"]])
    distinct, place = np.unique(np.concatenate(held), return_inverse=True)
    every = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
    parts = np.split(every, np.cumsum([len(h) for h in held])[:-1])
    return pa.table({"block": share["block"], "share": share["share"], "counts": pa.array([zlib.compress(p.tobytes(), 1) for p in parts], pa.binary())})


def scored(block: pa.Table, answers: pa.Table) -> pa.Table:
    """(doc_id, n_words, score) for the texts of a block, given the counts of its words and pairs."""
    texts = unpacked(block)
    sizes, word, pair = grams(texts)
    total = np.zeros(len(sizes))
    if len(word):
        counts = np.concatenate([np.frombuffer(zlib.decompress(c.as_buffer()), np.int64) for c in answers.sort_by("share")["counts"]])
        place = np.unique(np.concatenate([word, pair]), return_inverse=True)[1]
        alone, both = counts[place[: len(word)]], counts[place[len(word) :]]
        after = (pair != ANY) & (both > 0)
        # what the corpus lacks counts as if it stood there once
        each = np.log(BACKOFF * np.maximum(alone, 1) / max(counts[0], 1))
        each[after] = np.log(both[after] / alone[np.flatnonzero(after) - 1])
        total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), each, len(sizes))
    mean = pa.array(total / np.maximum(sizes, 1), pa.float64(), mask=sizes == 0)
    return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(sizes), "score": mean})


def scores(docs: DataFrame, corpus: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, score) for every row of `docs`: the mean log score of its words.

    A word is scored after the one before it if the corpus (`docs` itself if none is given) has that
    pair, else by its own share of all words, times BACKOFF.  Every word and pair of the corpus
    counts, by 64 bits of hash.  Texts travel in blocks.  A block asks for each of its distinct words and
    pairs once, so that even the most frequent ones are no more than a row for each block.

    A text without words has a null score.  Rows that repeat an id each give one; other columns are ignored.
    """
    hashes = F.transform(words(F.lower(whole(text_col))), lambda w: F.xxhash64(w))
    blocks = lambda rows: rows.mapInArrow(word_blocks, "block long, packed binary").groupBy("block")
    rows = docs.select(F.col(id_col).alias("doc_id"), hashes.alias("words"))
    dealt = blocks(rows)
    asking = dealt.applyInArrow(asked(counting=corpus is None), ASKED)
    if corpus is not None:
        counted = blocks(corpus.select(hashes.alias("words"))).applyInArrow(asked(counting=True), ASKED)
        asking = asking.union(counted.withColumn("block", F.lit(None).cast("long")))  # these need no answer
    answers = asking.groupBy("share").applyInArrow(answered, "block long, share int, counts binary").where("block IS NOT NULL")
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), StructField("n_words", LongType()), StructField("score", DoubleType())])
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(scored, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of each document is within the whole corpus."""
    return scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
