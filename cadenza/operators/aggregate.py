"""Grouped aggregates: first values by order, distinct lists, frequencies and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_order(col: str, order_col: str) -> Column:
    """The first non-null value of col in order_col order (min_by alone would return a null)."""
    c = F.col(f"`{col}`")
    return F.min_by(c, F.when(c.isNotNull(), F.col(order_col)))


def concat_distinct(col: str, sep: str = ", ") -> Column:
    """The group's distinct non-null values in code-point order, joined by sep."""
    return F.array_join(F.array_sort(F.collect_set(F.col(f"`{col}`"))), sep)


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per non-null value (map-side combined before the shuffle)."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_k(
    counts: DataFrame,
    value_col: str,
    count_col: str,
    k: int,
    group_cols: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The k most frequent values per group, ranked 1..k by count descending, ties by the
    smaller value.  The rank filter lets Spark keep k rows per group on each task before
    the shuffle."""
    order = [F.col(count_col).desc(), F.col(value_col).asc()]
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        ranked = counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows here
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def year_counts(df: DataFrame, year_expr: Column, name: str = "rows", year_name: str = "year") -> DataFrame:
    """Rows per non-null year, in year order."""
    y = df.select(year_expr.alias(year_name)).filter(F.col(year_name).isNotNull())
    return y.groupBy(year_name).agg(F.count(F.lit(1)).alias(name)).orderBy(year_name)


def token_counts(df: DataFrame, column: str, sep: str = ",", trim: bool = False, name: str = "rows") -> DataFrame:
    """Count every piece of a delimited text column (pieces are not trimmed by default)."""
    from cadenza.functions.text import split_tokens

    pieces = df.filter(F.col(column).isNotNull()).select(
        F.explode(split_tokens(F.col(column), sep, trim)).alias("token")
    )
    return pieces.groupBy("token").agg(F.count(F.lit(1)).alias(name))
