"""Long-format quality reports: one table of (section, item, metric, value) per source."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "section string, item string, metric string, value string"


def report_rows(df: DataFrame, section: str, item: Column | str | None, metrics: Sequence[str]) -> DataFrame:
    """Stack the metric columns of a summary DataFrame into report rows."""
    item_col = F.lit(None).cast("string") if item is None else (F.col(item) if isinstance(item, str) else item)
    entries = [F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("string").alias("value")) for m in metrics]
    return df.select(
        F.lit(section).alias("section"), item_col.cast("string").alias("item"),
        F.explode(F.array(*entries)).alias("e"),
    ).select("section", "item", "e.metric", "e.value")


def combine(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_merged(published: DataFrame) -> DataFrame:
    """Winner counts ('true'/'false') and rows per distinct country (NULL once) of the
    published merged table, as (column_name, value, rows)."""
    winners = published.groupBy(F.col("winner").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    countries = published.groupBy(F.col("country").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return (
        winners.select(F.lit("winner").alias("column_name"), "value", "rows")
        .unionByName(countries.select(F.lit("country").alias("column_name"), "value", "rows"))
    )


def _metric_rows(df: DataFrame, section: str, item: str | None, skip: Sequence[str] = ()) -> DataFrame:
    metrics = [c for c in df.columns if c != item and c not in skip]
    return report_rows(df, section, item, metrics)


def profile_sections(sections: Sequence[tuple[str, DataFrame, str | None]]) -> DataFrame:
    """Union of summary DataFrames as report rows; each entry is (section, frame, item column)."""
    return combine([_metric_rows(df, name, item) for name, df, item in sections])
