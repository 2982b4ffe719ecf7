"""Placeholder strings that mean "missing", and the rule that turns them into SQL NULL.

Every CSV read of the original dataflow turned these cells into missing values, so cleaning
steps apply the same rule wherever such a read used to happen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The default missing-value markers of the pandas CSV reader, matched exactly (case and white
# space count): the empty string, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, -NaN, -nan, 1.#IND,
# 1.#QNAN, <NA>, N/A, NA, NULL, NaN, None, n/a, nan, null.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def token_to_null(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of the tokens exactly, else the text unchanged."""
    return F.when(~col.isin(list(tokens)), col)


def nan_to_null(col: Column) -> Column:
    """NULL for a floating NaN; Spark's count() would otherwise count NaN as present."""
    return F.when(~F.isnan(col), col)


def nulls_from_tokens(
    df: DataFrame,
    tokens: Iterable[str] = NULL_TOKENS,
    nan: bool = True,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Turn null tokens in text columns, and NaN in floating columns, into NULL.

    Columns keep their names, order and types; only the chosen columns (all by default)
    are touched.
    """
    tokens = list(tokens)
    chosen = set(columns) if columns is not None else None
    exprs = {}
    for field in df.schema.fields:
        if chosen is not None and field.name not in chosen:
            continue
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            exprs[field.name] = token_to_null(c, tokens)
        elif nan and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs[field.name] = nan_to_null(c)
    return df.withColumns(exprs) if exprs else df
