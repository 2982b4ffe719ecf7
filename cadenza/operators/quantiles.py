"""Exact and approximate quantiles of many columns at once, without one task per column.

`exact_quantiles` works on a long table (name, value) and returns the linearly interpolated
quantile at position q * (n - 1) of each column's ascending values.  Values are first reduced
to (value, count) pairs, which are dealt to partitions by ranges of column and value.  Counts per
partition tell where each wanted rank lies, and only there are values ranked.  So a task holds
one range at most, however large a column is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import checkpointed

QUARTILES = (0.25, 0.5, 0.75)


def _values(long_df: DataFrame, key: str, value: str) -> DataFrame:
    v = long_df.select(F.col(key).cast("string").alias("_k"), F.col(value).cast("double").alias("_v"))
    return v.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))


def exact_quantile_rows(
    long_df: DataFrame,
    probs: Sequence[float] = QUARTILES,
    key: str = "column_name",
    value: str = "value",
    ranges: int | None = None,
) -> list[tuple[str, float, float]]:
    """[(name, q, value)] for every name with at least one non-null value.

    `key` should have few distinct values (one per profiled column).  `ranges` is the number of
    partitions that values are dealt to; the session's shuffle partitions if not given.
    """
    pairs = _values(long_df, key, value).groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_c"))
    dealt = pairs.repartitionByRange(ranges, "_k", "_v") if ranges else pairs.repartitionByRange("_k", "_v")
    dealt = checkpointed(dealt.withColumn("_p", F.spark_partition_id()))
    parts = dealt.groupBy("_k", "_p").agg(F.sum("_c").alias("n"), F.min("_v").alias("least")).orderBy("_k", "least").collect()
    before: dict[str, int] = {}
    starts = []
    for r in parts:
        starts.append((r["_k"], r["_p"], before.get(r["_k"], 0), r["n"]))
        before[r["_k"]] = before.get(r["_k"], 0) + r["n"]
    position = {(k, q): q * (n - 1) for k, n in before.items() for q in probs}
    wanted = {(k, rank) for (k, _), at in position.items() for rank in (math.floor(at), math.ceil(at))}
    asked = [(k, p, start, rank) for k, p, start, n in starts for kk, rank in wanted if kk == k and start <= rank < start + n]
    if not asked:
        return []
    ranks = F.broadcast(long_df.sparkSession.createDataFrame(asked, "_k string, _p int, _start long, _rank long"))
    up_to = F.sum("_c").over(Window.partitionBy("_k", "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    held = dealt.join(ranks.select("_k", "_p").distinct(), ["_k", "_p"], "left_semi").withColumn("_end", up_to)
    inside = (F.col("_rank") < F.col("_start") + F.col("_end")) & (F.col("_rank") >= F.col("_start") + F.col("_end") - F.col("_c"))
    found = {(r["_k"], r["_rank"]): r["_v"] for r in held.join(ranks, ["_k", "_p"]).where(inside).select("_k", "_rank", "_v").collect()}
    out = []
    for (k, q), at in position.items():
        low, high = found[k, math.floor(at)], found[k, math.ceil(at)]
        out.append((k, float(q), low + (high - low) * (at - math.floor(at)) if high != low else low))
    return sorted(out)


def exact_quantiles(
    long_df: DataFrame,
    probs: Sequence[float] = QUARTILES,
    key: str = "column_name",
    value: str = "value",
    ranges: int | None = None,
) -> DataFrame:
    """Long result (key, q, value) of exact_quantile_rows."""
    rows = exact_quantile_rows(long_df, probs, key, value, ranges)
    return long_df.sparkSession.createDataFrame(rows, f"{key} string, q double, value double")


def approx_quantiles(
    long_df: DataFrame,
    probs: Sequence[float] = QUARTILES,
    key: str = "column_name",
    value: str = "value",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles from a fixed-size sketch; the rank error is at most n / accuracy."""
    vals = _values(long_df, key, value)
    q = vals.groupBy("_k").agg(F.percentile_approx("_v", list(probs), accuracy).alias("_qs"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    exploded = q.select(F.col("_k").alias(key), F.posexplode("_qs").alias("_i", "value"))
    return exploded.select(key, F.element_at(probs_arr, F.col("_i") + 1).alias("q"), "value")
