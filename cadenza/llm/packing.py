"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tokens import Encoder, tokenizer_file
from cadenza.session import checkpointed

#: Sequence length, end-of-document id, and how many length classes and pieces a planned sequence has.
WINDOW, END_ID = 4096, 2
CLASSES, PARTS = 256, 3
#: Pieces of one length class are ranked in this many groups, and one more for every SLICE pieces in all.
GROUPS, SLICE = 32, 10_000_000


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids, cut at multiples of the window."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(definition.value), np.array([end_id], "<u4")
        for part in parts:
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5, schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def combinations(size: int, parts: int) -> np.ndarray:
    """One column for each way to fill `size` with at most `parts` classes: how often it takes each class."""
    found: list[list[int]] = []

    def extend(chosen: list[int], room: int, least: int) -> None:
        if room == 0:
            found.append(chosen)
        elif len(chosen) + 1 == parts:
            if room >= least:
                found.append([*chosen, room])
        else:
            for c in [*range(least, room // 2 + 1), room]:
                extend([*chosen, c], room - c, c)

    extend([], size, 1)
    table = np.zeros((size, len(found)))
    for k, chosen in enumerate(found):
        np.add.at(table[:, k], np.array(chosen) - 1, 1)
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """x >= 0 that brings a @ x closest to b, by the active-set method of Lawson and Hanson."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], bool)
    for _ in range(steps):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        if (best := int(slope.argmax())) < 0 or slope[best] <= 1e-9 * max(1.0, b.max(initial=0)):
            break
        used[best] = True
        while used.any():
            full = np.zeros_like(x)
            full[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (full[used] > 0).all():
                break
            low = used & (full <= 0)
            with np.errstate(invalid="ignore", divide="ignore"):
                share = np.nanmin(np.where(low, x / (x - full), np.nan))
            x = x + (0.0 if np.isnan(share) else share) * (full - x)
            used &= x > 1e-12
            x[~used] = 0
        x = full if used.any() else np.zeros_like(x)
    return x


def plan(counts: np.ndarray, parts: int = PARTS) -> pd.DataFrame:
    """Which sequences take which pieces: (class, first, last, sequence, each).

    counts[c - 1] pieces are of class c; as many classes as `counts` has fill a sequence.  Pieces
    first..last of a class, by rank, go to sequences from `sequence` on, `each` to every one.
    """
    size, left, taken = len(counts), counts.astype(np.int64), np.zeros(len(counts), np.int64)
    rows: list[tuple] = []
    sequences = 0

    def take(chosen: np.ndarray, times: int) -> None:
        nonlocal sequences
        for c in np.flatnonzero(chosen):
            n = int(chosen[c]) * times
            rows.append((int(c) + 1, int(taken[c]), int(taken[c]) + n - 1, sequences, int(chosen[c])))
            taken[c] += n
            left[c] -= n
        sequences += times

    table = combinations(size, parts).astype(np.int64)
    repeats = np.floor(non_negative_least_squares(table.astype(float), counts.astype(float)) + 1e-6).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        chosen = table[:, k]
        if times := min(int(repeats[k]), int((left[chosen > 0] // chosen[chosen > 0]).min())):
            take(chosen, times)
    while left.any():  # what the combinations leave: the largest that fits, again and again
        chosen, room = np.zeros(size, np.int64), size
        while room and (fits := np.flatnonzero((left > chosen)[:room])).size:
            c = int(fits[-1])
            chosen[c] = min(int(left[c]), room // (c + 1))
            room -= int(chosen[c]) * (c + 1)
            if chosen[c] < left[c] and room >= c + 1:
                break
        take(chosen, int((left[chosen > 0] // chosen[chosen > 0]).min()))
    return pd.DataFrame(rows, columns=["class", "first", "last", "sequence", "each"])


def pack(cut: DataFrame, window: int = WINDOW, classes: int = CLASSES) -> DataFrame:
    """`cut` with sequence_id and offset: pieces put together so that sequences are nearly full.

    Lengths fall into classes.  The combinations of a few classes that fill a sequence are
    repeated as non-negative least squares over the histogram of classes says; what is left goes
    in greedily.  Only the histogram and the plan, both of bounded size, reach the driver.
    """
    spark = cut.sparkSession
    cut = checkpointed(cut)  # the texts are tokenized once
    groups = GROUPS + cut.count() // SLICE
    order = ["doc_id", "start", "length", "ids_crc32"]
    grouped = cut.withColumn("class", F.ceil(F.col("length") * classes / window).cast("int")).withColumn(
        "group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int")
    )
    counts = grouped.groupBy("class", "group").count().toPandas().sort_values(["class", "group"])
    if counts.empty:
        return cut.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    counts["before"] = counts.groupby("class")["count"].cumsum() - counts["count"]
    histogram = np.bincount(counts["class"] - 1, counts["count"], classes)
    starts = F.broadcast(spark.createDataFrame(counts[["class", "group", "before"]], "class int, group int, before long"))
    planned = F.broadcast(spark.createDataFrame(plan(histogram), "class int, first long, last long, sequence long, each long"))
    place = F.row_number().over(Window.partitionBy("class", "group").orderBy(*order)) - 1
    return (
        grouped.withColumn("place", place).join(starts, ["class", "group"]).withColumn("place", F.col("place") + F.col("before"))
        .join(planned, "class").where("place BETWEEN first AND last")
        .withColumn("sequence_id", F.expr("sequence + (place - first) DIV each"))
        .withColumn("offset", F.coalesce(F.sum("length").over(
            Window.partitionBy("sequence_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select(*cut.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): one row for each piece.

    Every token id of every document, with an end id after each, lies in exactly one piece, and
    pieces fill sequences of at most 4096 ids from offset 0 without gaps.  A null or empty text is
    its end id alone.  Rows that repeat a doc_id are packed as documents of their own; other
    columns are ignored.
    """
    return pack(pieces(docs, id_col, text_col, tokenizer))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of the documents table."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
