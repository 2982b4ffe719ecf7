"""Column-level steps: choose by type, add when missing, merge suffixed twins, prune sparse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the 'text' or 'numeric' columns (booleans are neither)."""
    if kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    elif kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.select(*[F.col(f"`{c}`") for c in keep])


def ensure_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column when it is absent; an existing column is left as it is."""
    return df if name in df.columns else df.withColumn(name, F.lit(value))


def coalesce_suffixed(df: DataFrame, columns: Iterable[str], suffix: str) -> DataFrame:
    """Fill each column from its suffixed twin and drop the twin (created when absent)."""
    for c in columns:
        twin = c + suffix
        if twin not in df.columns:
            continue
        if c in df.columns:
            df = df.withColumn(c, F.coalesce(F.col(c), F.col(twin)))
        else:
            df = df.withColumn(c, F.col(twin))
        df = df.drop(twin)
    return df


def null_counts_row(df: DataFrame) -> DataFrame:
    """One row: `_rows` and one null count per column, in a single pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    return df.agg(*aggs)


def null_share_report(df: DataFrame, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Per column (position from 1): nulls, null_fraction and whether pruning drops it."""
    counts = null_counts_row(df)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
        )
        for i, c in enumerate(df.columns)
    ]
    long = counts.select("_rows", F.explode(F.array(*entries)).alias("e")).select("_rows", "e.*")
    frac = F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows"))
    return long.select(
        "position", "column_name", "nulls", frac.alias("null_fraction"),
        (F.coalesce(frac >= F.lit(threshold), F.lit(False)) & ~F.col("column_name").isin(list(keep))).alias("dropped"),
    )


def sparse_columns(df: DataFrame, threshold: float, keep: Sequence[str] = ()) -> list[str]:
    """Columns whose null share is at least the threshold (one aggregate; none when empty)."""
    row = null_counts_row(df).collect()[0]
    total = row["_rows"]
    if not total:
        return []
    return [
        c for i, c in enumerate(df.columns)
        if c not in set(keep) and row[f"_n{i}"] / total >= threshold
    ]


def prune_sparse_columns(df: DataFrame, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose null share is at least the threshold.  The output schema depends
    on the data, so this runs one aggregate; persist or write the input first."""
    drop = sparse_columns(df, threshold, keep)
    return df.drop(*drop) if drop else df
