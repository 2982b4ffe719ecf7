"""What each day's artist responses changed in the clean artists table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.json import parse_detail_body
from cadenza.sources.responses import ARTIST_COLUMNS, counted_details, detail_record
from cadenza.streaming.artist_details import clean_artists_keyed

COMPARED = [c for c in ARTIST_COLUMNS if c != "timestamp"]


def with_arrival(details: DataFrame) -> DataFrame:
    """Stored detail responses with their order: by fetch time, then by file and row."""
    return details.withColumn("arrival", F.struct("fetched_at", "_metadata.file_path", "_metadata.row_index"))


def daily_records(details: DataFrame) -> DataFrame:
    """(artist_id, artist_key, day, arrival, record): the last usable response of each id and day, cleaned.

    record is null if the response has no name, so that its artist leaves the table.  artist_key is
    the id as written; ids that differ only in case are one artist.
    """
    usable = counted_details(details).withColumn("artist_key", parse_detail_body(F.col("body"))["id"])
    last = usable.groupBy("artist_key", F.to_date("fetched_at").alias("day")).agg(F.max_by(F.struct("fetched_at", "body"), "arrival").alias("r"), F.max("arrival").alias("arrival"))
    cleaned = clean_artists_keyed(last.select("artist_key", "arrival", "r.fetched_at", "r.body").select("artist_key", "arrival", *detail_record()))
    return cleaned.where("artist_id is not null").select(
        "artist_id", "artist_key", F.to_date("arrival.fetched_at").alias("day"), "arrival", F.when(F.col("present"), F.struct(*ARTIST_COLUMNS)).alias("record")
    )


def snapshot_changes(details: DataFrame) -> DataFrame:
    """(day, artist_id, change, changed_columns, old_timestamp, new_timestamp) for each record that a day's responses changed.

    `details` holds responses with the column `arrival`, which orders them.  A day's snapshot is the
    clean artists table made of all responses up to its end, wherever they stand in the input.  Only
    days on which an artist was fetched are compared, and only one response a day and id.
    """
    records = daily_records(details)
    # ids that differ in case take part in each other's days: the latest one with a name counts
    days, keys = (records.select("artist_id", c).distinct() for c in ("day", "artist_key"))
    so_far = Window.partitionBy("artist_id", "artist_key").orderBy("day")
    versions = records.select("artist_id", "artist_key", "day", F.struct("arrival", "record").alias("v"))
    known = days.join(keys, "artist_id").join(versions, ["artist_id", "artist_key", "day"], "left").withColumn("v", F.last("v", ignorenulls=True).over(so_far))
    there = F.col("v.record").isNotNull()
    snapshot = known.groupBy("artist_id", "day").agg(F.max_by(F.when(there, F.col("v.record")), F.when(there, F.col("v.arrival"))).alias("new"))
    compared = snapshot.withColumn("old", F.lag("new").over(Window.partitionBy("artist_id").orderBy("day")))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(COMPARED)]
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    change = F.when(new & ~old, "added").when(old & ~new, "removed").when(old & new & (F.size("columns") > 0), "changed")
    return (
        compared.withColumn("columns", F.array_compact(F.array(*differs)))
        .select("day", "artist_id", change.alias("change"), F.when(old & new, F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                F.col("old.timestamp").alias("old_timestamp"), F.col("new.timestamp").alias("new_timestamp"))
        .where("change is not null")
    )
