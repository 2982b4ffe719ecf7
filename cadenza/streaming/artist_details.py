"""Keep the clean artists table current from detail responses as they land.

Responses arrive as files in a landing folder, named in the order in which they land.  Each
micro-batch keeps its latest usable response per artist id (latest fetch time; ties go to the
later row: later file, then later row in the file), flattened and cleaned, and adds it to a
folded table.  The stream itself has no state: what is newest is settled in the table, so late
responses and batches that run again do no harm, and the checkpoint only records what was read.

The current table is the newest version of every artist, without artists whose latest response
lacks an id or a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.dates import parse_partial_date
from cadenza.functions.json import is_json_object, parse_detail_body
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.functions.text import lowercase_text, text_columns
from cadenza.sources.responses import ARTIST_COLUMNS, OK_STATUS, detail_record
from cadenza.sources.tables import ARTIST_DETAILS_SCHEMA
from cadenza.sources.folded import FoldedTable, newest


def landed_details(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed detail responses with their arrival order."""
    reader = spark.readStream.schema(ARTIST_DETAILS_SCHEMA).option("pathGlobFilter", pattern)
    reader = reader.option("maxFileAge", "36500d")  # a file that lands late still counts
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing_dir)
    return raw.select(
        "id", "status", "fetched_at", "body",
        F.struct(
            F.col("fetched_at"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
        ).alias("arrival"),
    )


def latest_per_artist(landed: DataFrame) -> DataFrame:
    """Per body id, the latest of the usable responses."""
    usable = landed.filter((F.col("status") == OK_STATUS) & is_json_object(F.col("body")))
    keyed = usable.withColumn("artist_key", parse_detail_body(F.col("body")).getField("id"))
    return keyed.groupBy("artist_key").agg(
        F.max_by(F.struct("fetched_at", "body"), F.col("arrival")).alias("latest"),
        F.max("arrival").alias("arrival"),
    )


def clean_artists_keyed(flat_with_key: DataFrame) -> DataFrame:
    """clean_artists row by row, keeping the stream key and marking dropped rows."""
    rows = nulls_from_tokens(flat_with_key, columns=ARTIST_COLUMNS)
    rows = rows.withColumn("present", F.col("artist_id").isNotNull() & F.col("name").isNotNull())
    rows = lowercase_text(rows, exclude=["artist_key"])
    rows = rows.withColumns({
        "begin_date": parse_partial_date(F.col("begin_date")),
        "end_date": parse_partial_date(F.col("end_date")),
    })
    texts = [c for c in text_columns(rows) if c in ARTIST_COLUMNS]
    rows = rows.withColumns({c: F.when(F.col(c) == F.lit("n/a"), F.lit("")).otherwise(F.col(c)) for c in texts})
    return rows.select("artist_key", "arrival", "present", *ARTIST_COLUMNS)


def artist_versions(spark: SparkSession, table_dir: str) -> FoldedTable:
    return FoldedTable(spark, table_dir, newest("artist_key", "arrival"))


def upsert_sink(table_dir: str):
    """foreachBatch function that adds each batch's latest artist records to the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_artist(batch).select("artist_key", "arrival", "latest.*")
        versions = clean_artists_keyed(latest.select("artist_key", "arrival", *detail_record()))
        artist_versions(batch.sparkSession, table_dir).write(versions, batch_id)

    return write


def start_artist_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start (or resume) the upsert stream.  available_now processes what has landed and stops;
    otherwise the query keeps running on a processing-time trigger."""
    landed = landed_details(spark, landing_dir, pattern, files_per_batch)
    writer = landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert_sink(table_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_artists(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean artists table as of the last completed batch: one row per artist id."""
    latest = artist_versions(spark, table_dir).read()
    if latest is None:  # no batch has completed yet
        return spark.createDataFrame([], clean_artists_schema())
    rows = latest.filter(F.col("present"))
    # ids that differ only in letter case clean to the same artist_id: the latest one wins
    one = rows.groupBy("artist_id").agg(F.max_by(F.struct(*ARTIST_COLUMNS), F.col("arrival")).alias("v"))
    return one.select("v.*")


def clean_artists_schema() -> T.StructType:
    text = [T.StructField(c, T.StringType()) for c in ARTIST_COLUMNS]
    types = {"begin_date": T.DateType(), "end_date": T.DateType(), "timestamp": T.TimestampNTZType()}
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in text])
