"""Distribution and quality summaries of the raw tables (the numbers behind the charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.aggregate import top_k
from cadenza.operators.distributions import box_stats, density_curve, histogram, outlier_rows, to_long
from cadenza.operators.correlation import correlation_matrix
from cadenza.operators.profile import describe_numeric, describe_text
from cadenza.operators.quantiles import approx_quantiles, exact_quantiles
from cadenza.sources.tables import TRACK_NUMERIC, TRACK_TEXT

TOP_K = 10


def track_numbers_long(null_free: DataFrame, ids=()) -> DataFrame:
    return to_long(null_free, TRACK_NUMERIC, ids=ids)


def describe_track_numbers(null_free: DataFrame) -> DataFrame:
    return describe_numeric(null_free, TRACK_NUMERIC)


def describe_track_text(null_free: DataFrame) -> DataFrame:
    return describe_text(null_free, TRACK_TEXT)


def track_quartiles(null_free: DataFrame) -> DataFrame:
    return exact_quantiles(track_numbers_long(null_free))


def approx_track_quartiles(null_free: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_quantiles(track_numbers_long(null_free), accuracy=accuracy)


def outlier_counts(null_free: DataFrame) -> DataFrame:
    """Interquartile fences and the number of values outside them, per numeric column."""
    stats = box_stats(track_numbers_long(null_free))
    return stats.select("column_name", "q1", "q3", "iqr", "lower", "upper", "outliers")


def track_box_stats(null_free: DataFrame) -> DataFrame:
    stats = box_stats(track_numbers_long(null_free))
    return stats.select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def track_outlier_rows(null_free: DataFrame) -> DataFrame:
    return outlier_rows(track_numbers_long(null_free, ids=["row_no"]), ids=["row_no"])


def numeric_histograms(null_free: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(track_numbers_long(null_free), bins)


def popularity_histogram(null_free: DataFrame, bins: int = 10) -> DataFrame:
    long = null_free.select(F.col("popularity").cast("double").alias("value"), F.lit("p").alias("g"))
    return histogram(long, bins, groups=["g"]).drop("g")


def repeat_cohort_histograms(multiplicity: DataFrame, bins: int = 10) -> DataFrame:
    """Popularity histograms of rows whose track id repeats and of the rest, each cohort on
    its own range."""
    long = multiplicity.select("repeated", F.col("popularity").cast("double").alias("value"))
    return histogram(long, bins, groups=["repeated"])


def popularity_density(null_free: DataFrame) -> DataFrame:
    return density_curve(null_free, "popularity", points=200, hist_bins=10)


def track_correlations(null_free: DataFrame) -> DataFrame:
    return correlation_matrix(null_free, TRACK_NUMERIC)


def approx_distinct_text(null_free: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of the text columns (relative error about rsd)."""
    long = to_long(null_free, TRACK_TEXT, cast="string")
    return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_unique"))


def top_ten_values(sources: dict[str, tuple[DataFrame, list[str]]], k: int = TOP_K) -> DataFrame:
    """The k most frequent non-null values of each charted column, ranked by count then by
    the smaller value.  `sources` maps a table label to (DataFrame, columns); each table is
    unpivoted and scanned once, and the source is named 'label.column'."""
    parts = None
    for label, (df, cols) in sources.items():
        long = to_long(df, cols, cast="string").select(
            F.concat(F.lit(f"{label}."), F.col("column_name")).alias("source"), "value"
        )
        parts = long if parts is None else parts.unionByName(long)
    counts = parts.filter(F.col("value").isNotNull()).groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = top_k(counts, "value", "rows", k, group_cols=["source"])
    return ranked.select("source", "rank", "value", "rows")


def award_year_stats(years: DataFrame) -> DataFrame:
    """One row of statistics, box-plot figures and outlier count of a `value` column;
    statistics are NULL when there are no values."""
    spark = years.sparkSession
    long = years.select(F.lit("year").alias("column_name"), F.col("value").cast("double").alias("value"))
    mom = long.filter(F.col("value").isNotNull()).agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    ).collect()[0].asDict()
    box = {}
    if mom["count"]:
        box = box_stats(long).collect()[0].asDict()
    row = (
        mom["count"], mom["mean"], mom["std"], mom["min"], box.get("q1"), box.get("median"), box.get("q3"),
        mom["max"], box.get("lower"), box.get("upper"), box.get("lower_whisker"), box.get("upper_whisker"),
        box.get("outliers", 0 if mom["count"] == 0 else None),
    )
    schema = (
        "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, "
        "max double, lower_fence double, upper_fence double, lower_whisker double, "
        "upper_whisker double, outliers bigint"
    )
    return spark.createDataFrame([row], schema)
