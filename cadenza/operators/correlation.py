"""Pearson correlation of all pairs of columns from sums that tasks compute as matrix products."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Over the rows that have both values of a pair: their number, and the sum, square sum, least and greatest
#: value of the first, each less a centre; and the sum of products.
SUMS, LEAST, GREATEST = ("n", "sum", "squares", "products"), "least", "greatest"


def pair_sums(x: np.ndarray) -> dict[str, np.ndarray]:
    """The figures above for each ordered pair of columns; missing values are NaN."""
    there = ~np.isnan(x)
    value, ones = np.where(there, x, 0.0), there.astype(float)
    least, greatest = (
        np.array([[edge(np.where(there[:, i] & there[:, j], x[:, i], start), initial=start) for j in range(x.shape[1])] for i in range(x.shape[1])])
        for edge, start in ((np.min, np.inf), (np.max, -np.inf))
    )
    return {"n": ones.T @ ones, "sum": value.T @ ones, "squares": (value**2).T @ ones, "products": value.T @ value, LEAST: least, GREATEST: greatest}


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (self-pairs included) over the rows where
    both values are present; NULL with fewer than two such rows or a constant column.

    NaN counts as missing.  The first pass finds each column's mean, around which the second one
    sums squares and products, so that large values lose no digits.
    """
    cols = list(columns)
    numbers = df.select(*(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"c{k}") for k, c in enumerate(cols)))
    centre = np.array([m or 0.0 for m in numbers.agg(*(F.avg(c) for c in numbers.columns)).first()])
    pairs = list(product(range(len(cols)), repeat=2))

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1) - centre
            found = pair_sums(x)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(range(len(pairs)), pa.int32())} | {name: pa.array(m.ravel()) for name, m in found.items()})

    parts = numbers.mapInArrow(of_task, "pair int, " + ", ".join(f"{name} double" for name in (*SUMS, LEAST, GREATEST)))
    total = parts.groupBy("pair").agg(*(F.sum(c).alias(c) for c in SUMS), F.min(LEAST).alias(LEAST), F.max(GREATEST).alias(GREATEST))
    found = {pairs[r["pair"]]: r for r in total.collect()}

    def correlation(i: int, j: int) -> float | None:
        a, b = found.get((i, j)), found.get((j, i))
        if a is None or a["n"] < 2 or a[LEAST] == a[GREATEST] or b[LEAST] == b[GREATEST]:
            return None
        spread = [max(r["squares"] - r["sum"] ** 2 / r["n"], 0.0) ** 0.5 for r in (a, b)]
        if not all(spread):
            return None
        return 1.0 if i == j else (a["products"] - a["sum"] * b["sum"] / a["n"]) / (spread[0] * spread[1])

    rows = [(cols[i], cols[j], correlation(i, j)) for i, j in pairs]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, corr double")
