"""Duplicate handling without windows over hot keys.

Per-group counts are two-phase aggregates joined back to the rows, so a key holding a large
share of the rows is pre-aggregated on every task and the join-back can be split by adaptive
skew handling.  Numbering rows inside a key splits each key into ranges of the order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key(columns: Sequence[str]) -> Column:
    cols = [F.col(f"`{c}`") for c in columns]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def attach_group_count(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Add the number of rows sharing each row's key; NULLs in keys compare equal."""
    left = df.withColumn("_gk", _key(keys))
    counts = left.groupBy(F.col("_gk").alias("_gk_r")).agg(F.count(F.lit(1)).alias(name))
    joined = left.join(counts, left["_gk"].eqNullSafe(counts["_gk_r"]), "inner")
    return joined.drop("_gk", "_gk_r")


def duplicated_rows(df: DataFrame, ignore: Sequence[str] = (), name: str = "copies") -> DataFrame:
    """Every row that has at least one exact copy (ignoring the named columns), with the
    size of its set of copies."""
    compare = [c for c in df.columns if c not in set(ignore)]
    return attach_group_count(df, compare, name).filter(F.col(name) > 1)


def flag_repeated_key(df: DataFrame, keys: Sequence[str], name: str = "repeated") -> DataFrame:
    """Flag rows whose key occurs in more than one row."""
    counted = attach_group_count(df, keys, "_key_rows")
    return counted.withColumn(name, F.col("_key_rows") > 1).drop("_key_rows")


def distinct_keep_first(df: DataFrame, order_col: str) -> DataFrame:
    """Remove exact repeats (all columns but order_col), keeping the earliest order value."""
    compare = [c for c in df.columns if c != order_col]
    return df.groupBy(*compare).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The whole earliest row of each key, as a two-phase aggregate."""
    others = [c for c in df.columns if c not in set(keys)]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_first"))
    return best.select(*keys, "_first.*").select(*df.columns)


def ordinal_within_key(
    df: DataFrame,
    key: str,
    order_col: str,
    name: str = "occurrence",
    span: int = 1 << 20,
) -> DataFrame:
    """Number each key's rows 1, 2, ... by an integral order column (ties broken arbitrarily).

    Rows are numbered inside (key, order_col // span) slices, and each slice is offset by the
    row count of the key's earlier slices, so no task holds more than `span` order values of
    one key however many rows the key has.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / F.lit(span)))
    local = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(order_col))
    numbered = sliced.withColumn("_local", local)
    sizes = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, [key, "_slice"])
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_slice", "_local", "_offset"
    )


def duplicate_count(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: total_rows and duplicate_rows (rows beyond the first of each identical set)."""
    compare = [c for c in df.columns if c not in set(ignore)]
    groups = df.groupBy(*compare).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )
