"""Row filters around missing values and exact lookups."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any column (or in any of `subset`)."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def any_null(columns: Iterable[str]):
    cols = [F.col(f"`{c}`").isNull() for c in columns]
    return reduce(lambda a, b: a | b, cols, F.lit(False))


def rows_with_nulls(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """The rows drop_null_rows would drop."""
    return df.filter(any_null(subset if subset is not None else df.columns))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive for text)."""
    return df.filter(F.col(column) == F.lit(value))


def head_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The first n rows in input order (a top-n: each task keeps n rows before the merge)."""
    return df.orderBy(order_col).limit(n)
