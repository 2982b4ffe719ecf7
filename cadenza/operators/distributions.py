"""The numbers behind distribution charts: histograms, box plots, outliers, density, shares.

All operators take a long table (group columns..., value) so that every column of a table is
handled by the same few passes rather than one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.quantiles import exact_quantile_rows


def to_long(
    df: DataFrame,
    columns: Sequence[str],
    ids: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    cast: str = "double",
) -> DataFrame:
    """Unpivot columns into (ids..., name, value) rows, values cast to one type."""
    typed = df.select(*ids, *[F.col(f"`{c}`").cast(cast).alias(c) for c in columns])
    return typed.unpivot(list(ids), list(columns), name, value)


def histogram(
    long_df: DataFrame,
    bins: int,
    groups: Sequence[str] = ("column_name",),
    value: str = "value",
) -> DataFrame:
    """Equal-width bins from each group's min to max: left-closed, the last one closed.

    A constant group spans min - 0.5 to max + 0.5.  Every bin appears, empty ones with 0
    rows.  Output: groups..., bin, lower, upper, rows.
    """
    g = list(groups)
    vals = long_df.select(*g, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    stats = vals.groupBy(*g).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    stats = stats.select(
        *g,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    # one row per group: its size is bounded by the number of groups, not by the data
    binned = vals.join(F.broadcast(stats), g).select(
        *g, F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("rows"))
    frame = stats.select(*g, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = frame.join(counts, [*g, "bin"], "left")
    return out.select(
        *g,
        "bin",
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def iqr_fences(long_df: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """Per group: q1, median, q3 (exact), iqr and the fences q1 - 1.5 iqr, q3 + 1.5 iqr."""
    spark = long_df.sparkSession
    rows = exact_quantile_rows(long_df, (0.25, 0.5, 0.75), key, value)
    by_key: dict[str, dict[float, float]] = {}
    for k, q, v in rows:
        by_key.setdefault(k, {})[q] = v
    data = []
    for k, qs in by_key.items():
        q1, med, q3 = qs[0.25], qs[0.5], qs[0.75]
        iqr = q3 - q1
        data.append((k, q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    schema = f"{key} string, q1 double, median double, q3 double, iqr double, lower double, upper double"
    return spark.createDataFrame(data, schema)


def _outside(v, lower="lower", upper="upper"):
    return (v < F.col(lower)) | (v > F.col(upper))


def box_stats(long_df: DataFrame, key: str = "column_name", value: str = "value") -> DataFrame:
    """Quartiles, whiskers (the most extreme values inside the fences) and outlier counts."""
    fences = iqr_fences(long_df, key, value)
    v = F.col(value).cast("double")
    vals = long_df.filter(F.col(value).isNotNull()).select(F.col(key).cast("string").alias(key), v.alias("_v"))
    # fences hold one row per profiled column
    joined = vals.join(F.broadcast(fences), key)
    agg = joined.groupBy(key).agg(
        F.min(F.when(F.col("_v") >= F.col("lower"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("upper"), F.col("_v"))).alias("upper_whisker"),
        F.count_if(_outside(F.col("_v"))).cast("long").alias("outliers"),
    )
    return fences.join(agg, key, "left")


def outlier_rows(
    long_df: DataFrame, ids: Sequence[str], key: str = "column_name", value: str = "value"
) -> DataFrame:
    """(ids..., key, value) for every value strictly outside its group's fences."""
    fences = iqr_fences(long_df, key, value)
    vals = long_df.filter(F.col(value).isNotNull()).select(
        *ids, F.col(key).cast("string").alias(key), F.col(value).cast("double").alias(value)
    )
    joined = vals.join(F.broadcast(fences.select(key, "lower", "upper")), key)
    return joined.filter(_outside(F.col(value))).select(*ids, key, value)


def density_curve(
    values: DataFrame, value: str, points: int = 200, hist_bins: int = 10
) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s * n^(-1/5) on `points` evenly
    spaced points from min to max, plus the curve scaled to a `hist_bins`-bin histogram.

    Values are first reduced to (value, count) pairs; each pair is expanded over the grid
    and the contributions summed per point, so no task holds all values.
    """
    spark: SparkSession = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    st = v.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).collect()[0]
    schema = T.StructType([
        T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()),
        T.StructField("density", T.DoubleType()), T.StructField("scaled", T.DoubleType()),
    ])
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if not n or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    counts = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    grid = counts.select("_v", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    z = (x - F.col("_v")) / F.lit(h)
    contrib = F.col("_c") * F.lit(norm) * F.exp(-0.5 * z * z)
    dens = grid.groupBy("point").agg(F.sum(contrib).alias("_sum"))
    density = F.col("_sum") / F.lit(n * h)
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / hist_bins)).alias("scaled"),
    )


def category_share(df: DataFrame, column: str, digits: int = 1, name: str = "rows") -> DataFrame:
    """Rows per value and its percentage of all rows, rounded half to even.

    The rounding is done on integers (quotient and remainder of 100 * 10^digits * rows by
    the total), so an exact half is recognised as such rather than as its binary neighbour.
    """
    total = df.count()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    if not total:
        return counts.withColumn("pct", F.lit(None).cast("double"))
    scale = 10 ** digits
    num = F.col(name).cast("long") * F.lit(100 * scale)
    q = F.expr(f"(`{name}` * {100 * scale}) div {total}")
    twice_rem = (num - q * F.lit(total)) * 2
    up = (twice_rem > F.lit(total)) | ((twice_rem == F.lit(total)) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return counts.withColumn("pct", rounded.cast("double") / F.lit(float(scale)))
