"""Byte-pair merges of short strings, as joins and folds over a piece table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.text import let

#: The most characters that are merged together; callers cut longer runs.  The cuts of a run are the bits of one number.
LONGEST_RUN = 61


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def merged(runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """(run, parts) for distinct strings (run) of 1 to LONGEST_RUN characters: the pieces that make them up.

    All substrings as long as pieces can be meet the piece table (token, rank, id) in a join and
    make up the run's lattice.  A fold over it merges the adjacent pair of lowest rank, the leftmost
    of equals, until no pair is a piece.  parts holds (start, id) in order; a character that is no
    piece has a null id.
    """
    longest = pieces.agg(F.max(F.length("token"))).first()[0] or 1
    size, start, end = F.length("run"), F.col("start"), F.col("end")
    edge = F.struct("rank", "start", "id", (_bit(start) + _bit(end)).alias("ends"), (2 * _bit(end) - _bit(start)).alias("reach"))
    lattice = (
        runs.select("run", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
        .withColumn("end", F.explode(F.sequence(start + 1, F.least(size, start + longest))))
        .withColumn("token", F.expr("substring(run, start + 1, end - start)"))
        .join(F.broadcast(pieces), "token", "left")  # as large as the vocabulary, whatever the input
        .where(F.col("id").isNotNull() | (end == start + 1))
        .groupBy("run").agg(F.collect_list(edge).alias("edges"), F.array_sort(F.collect_list(F.when(end > start + 1, edge))).alias("pairs"))
    )

    def merge(cuts: Column, _: Column) -> Column:
        joins_two = lambda e: (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(cuts.bitwiseAND(e["reach"])) == 3)
        inner = let(F.get(F.filter("pairs", joins_two), F.lit(0)), lambda e: e["reach"] - e["ends"])
        return F.coalesce(cuts.bitwiseAND(F.bitwise_not(inner)), cuts)

    every = 2 * _bit(size) - 1
    cuts = F.when(F.size("pairs") == 0, every).otherwise(F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), every, merge))
    left = let(cuts, lambda c: F.filter("edges", lambda e: c.bitwiseAND(e["reach"]) == e["ends"]))
    return lattice.select("run", F.array_sort(F.transform(left, lambda e: F.struct(e["start"].alias("start"), e["id"].alias("id")))).alias("parts"))
