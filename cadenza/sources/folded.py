"""A table in a shared folder that is written batch by batch and folded now and then.

Batches add their rows to the current generation.  After some batches, all rows are folded into a
snapshot with one row a key, which begins the next generation:

    <folder>/<generation>/snapshot/            what all rows up to that batch fold to; none in the first
    <folder>/<generation>/batches/<batch>/     rows written since

A snapshot counts from the moment its success mark exists, which Spark writes last.  So readers see
the old generation or the new one, never a mixture, and a fold that stopped half-way is done again.
Old generations stay until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST = "start"


def _names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder of any file system that Spark reads; nothing if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


Fold = Callable[[DataFrame], DataFrame]


def newest(key: str, order: str) -> Fold:
    """Keeps the row with the greatest `order`, which may be a struct, of each key."""

    def fold(rows: DataFrame) -> DataFrame:
        row = F.max_by(F.struct(*rows.columns), F.col(order)).alias("v")
        return rows.groupBy(F.col(key).alias("_key")).agg(row).select("v.*")

    return fold


class FoldedTable:
    """Rows that `fold` makes one of for each key; folding in parts must give the same as folding at once.

    One writer at a time, with rising batch numbers.  Writing a batch again replaces it, or does
    nothing if it is folded already.  `fold_every` bounds how many batches a reader meets.
    """

    def __init__(self, spark: SparkSession, folder: str, fold: Fold, fold_every: int = 16) -> None:
        self.spark, self.folder, self.folded, self.fold_every = spark, folder.rstrip("/"), fold, fold_every

    def generation(self) -> str:
        """The newest generation whose snapshot is complete."""
        folded = [name for name in _names(self.spark, self.folder) if name != FIRST]
        return next((g for g in reversed(folded) if "_SUCCESS" in _names(self.spark, f"{self.folder}/{g}/snapshot")), FIRST)

    def _parts(self) -> list[str]:
        base = f"{self.folder}/{self.generation()}"
        batches = [f"{base}/batches/{b}" for b in _names(self.spark, f"{base}/batches")]
        complete = [b for b in batches if "_SUCCESS" in _names(self.spark, b)]
        return complete if base.endswith(f"/{FIRST}") else [f"{base}/snapshot", *complete]

    def read(self) -> DataFrame | None:
        """One row a key, or None before the first batch."""
        parts = [self.spark.read.parquet(p) for p in self._parts()]
        return self.folded(reduce(DataFrame.unionByName, parts)) if parts else None

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch; fold the generation when it has `fold_every` of them."""
        generation = self.generation()
        if generation != FIRST and batch_id <= int(generation):
            return
        batches = f"{self.folder}/{generation}/batches"
        self.folded(rows).write.mode("overwrite").parquet(f"{batches}/{batch_id:012d}")
        if len(_names(self.spark, batches)) >= self.fold_every:
            self.begin_generation(batch_id)

    def begin_generation(self, batch_id: int) -> None:
        """Fold everything up to this batch into a snapshot."""
        self.read().write.mode("overwrite").parquet(f"{self.folder}/{batch_id:012d}/snapshot")
