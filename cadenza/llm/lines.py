"""Lines that many documents share, found with levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import BLANKS, hash_pair, let, lower_ascii, unused, whole
from cadenza.session import new_run_id, work_path

#: A line counts from so many characters on, and goes if so many documents hold it.
MIN_CHARS, MIN_DOCS = 20, 3
#: Documents come in so many batches; so many runs of a level are merged into one of the next.
BATCHES, FAN_IN = 4, 2


class LineRuns:
    """Runs of (line, docs, last) sorted by line hash: in how many documents a line is, and the last one.

    Each batch adds a run to the lowest level.  When a level has FAN_IN runs, they are merged into
    one run of the next level, so that there are never more than a few runs for each level and
    each hash is rewritten once a level.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.levels, self.written = spark, folder, [[]], 0

    def _write(self, run: DataFrame) -> str:
        self.written += 1
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions("line").write.parquet(path)
        return path

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """A batch of (line, doc_id); no other batch may hold the same documents."""
        own = lines.groupBy("line").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
        self.levels[0].append(self._write(own))
        for level, paths in enumerate(self.levels):
            if len(paths) < FAN_IN:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._merged(paths)))
            self.levels[level] = []

    def shared(self, min_docs: int) -> DataFrame:
        """(line, last) for the lines of at least `min_docs` documents."""
        return self._merged([p for paths in self.levels for p in paths]).where(F.col("docs") >= min_docs).select("line", "last")


def _key(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """`docs` with the columns n_lines and n_dropped, and without lines that many documents share.

    Lines are equal if they are so without blanks at their ends and with A-Z in lower case.  A
    line of at least `min_chars` characters that at least `min_docs` documents hold stays only in
    the one with the greatest id, there at every place.  A null or empty text is one empty line, and
    comes back empty.  Rows with one id count as one document.  A row with a null id counts for
    none, and loses the lines that go elsewhere.  Other columns stay as they are.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "lines", new_run_id())
    text = whole(text_col)
    id_name, hash_name, own_hash, stay_name, gone_name = unused(docs, "_id", "_hash", "_text_hash", "_stay", "_gone")
    row = [F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash")]
    long_lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("place"), _key(line).alias("key"))),
        lambda x: F.char_length(x["key"]) >= min_chars,
    )
    (
        docs.select(*row, F.explode(long_lines).alias("x"))
        .select("doc_id", "text_hash", "x.place", hash_pair(lower_ascii(F.col("x.key"))).alias("line"))
        .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)))
        .write.partitionBy("batch").parquet(f"{folder}/lines")
    )
    lines = spark.read.schema("doc_id long, text_hash long, place int, line struct<a: long, b: long>, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(BATCHES):
        runs.add(lines.where(F.col("batch") == batch))
    shared = runs.shared(min_docs).select(F.col("line").alias("shared_line"), "last")
    elsewhere = (F.col("line") == F.col("shared_line")) & F.coalesce(F.col("doc_id") < F.col("last"), F.col("last").isNotNull())
    stay = (
        lines.join(shared, elsewhere, "left_anti")
        .groupBy(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name)).agg(F.collect_set("place").alias(stay_name))
    )
    split = F.split(text, "\n")
    own_long = F.transform(long_lines, lambda x: x["place"])
    gone = F.array_except(own_long, F.coalesce(stay_name, F.array().cast("array<int>")))
    left = let(split, lambda s: F.transform(F.array_except(F.sequence(F.lit(0), F.size(s) - 1), F.col(gone_name)), lambda i: F.get(s, i)))
    return (
        docs.withColumn(own_hash, F.xxhash64(text))
        .join(stay, F.col(id_col).eqNullSafe(F.col(id_name)) & (F.col(own_hash) == F.col(hash_name)), "left")
        .withColumn(gone_name, gone)
        .withColumns({"n_lines": F.size(split).cast("long"), "n_dropped": F.size(gone_name).cast("long"), text_col: F.array_join(left, "\n")})
        .select(*(c for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")
    )


def shared_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to others, and the hash of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
