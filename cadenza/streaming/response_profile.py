"""Daily profiles of artist responses, kept as summaries that merge.

Each micro-batch is reduced to one small row for every day and column: how many cells there are and
how many lack a value, the least and the greatest value, and a sketch of the distinct ones.  Figures
of any span of days come from these rows alone, so responses are read once, however late they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.nulls import nulls_from_tokens
from cadenza.operators.distributions import to_long
from cadenza.sources.folded import FoldedTable
from cadenza.sources.responses import parsed_details
from cadenza.streaming.artist_details import landed_details

PROFILED = ("artist_id", "name", "sort_name", "type", "country", "begin_area", "begin_date", "end_date")
#: Size of a sketch as a power of two: distinct counts are off by about half a percent, small ones by none.
SKETCH_BITS = 15


def summaries(details: DataFrame) -> DataFrame:
    """(day, column_name, rows, nulls, least, greatest, sketch) of the usable responses."""
    rows = nulls_from_tokens(parsed_details(details).select(F.to_date("fetched_at").alias("day"), *PROFILED))
    return to_long(rows, PROFILED, ids=("day",), cast="string").groupBy("day", "column_name").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"), F.min("value").alias("least"), F.max("value").alias("greatest"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"),
    )


def merged(parts: DataFrame) -> DataFrame:
    """One summary for each day and column."""
    return parts.groupBy("day", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def start_profile_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> StreamingQuery:
    """Summarise what has landed since the last run, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        FoldedTable(batch.sparkSession, table_dir, merged).write(summaries(batch), batch_id)

    landed = landed_details(spark, landing_dir, pattern, files_per_batch)
    return landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).trigger(availableNow=True).start()


def daily_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each day's rows and nulls by column, and the figures of that day and all before it."""
    stored = FoldedTable(spark, table_dir, merged).read()
    days = summaries(spark.createDataFrame([], "id string, status int, fetched_at timestamp_ntz, body string")) if stored is None else stored
    so_far = Window.partitionBy("column_name").orderBy("day")  # one row a day
    return days.select(
        "day", "column_name", "rows", "nulls", F.sum("rows").over(so_far).alias("rows_to_date"), F.sum("nulls").over(so_far).alias("nulls_to_date"),
        F.min("least").over(so_far).alias("min_to_date"), F.max("greatest").over(so_far).alias("max_to_date"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_to_date"),
    )
