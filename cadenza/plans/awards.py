"""Award nominations: cleaning, database seeding and round trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.dates import parse_offset_time
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.functions.text import lowercase_text
from cadenza.operators.profile import column_info
from cadenza.operators.rows import drop_null_rows, rows_with_nulls
from cadenza.sources.csv import read_csv
from cadenza.sources.headed_csv import read_by_header
from cadenza.sources.jdbc import read_whole_table, replace_table
from cadenza.sources.tables import NOMINATIONS_SCHEMA

log = logging.getLogger(__name__)

AWARD_COLUMNS = ("year", "title", "category", "nominee", "artist", "winner")
AWARDS_TABLE = "awardNominations"


def nominations_null_tokens(nominations: DataFrame) -> DataFrame:
    return nulls_from_tokens(nominations)


def complete_nominations(nominations: DataFrame) -> DataFrame:
    """Nominations without a missing value in any of the raw columns (repeats kept)."""
    return drop_null_rows(nominations_null_tokens(nominations))


def null_award_rows(nominations: DataFrame) -> DataFrame:
    """The nominations award cleaning drops: a missing value in any raw column."""
    return rows_with_nulls(nominations_null_tokens(nominations))


def clean_awards(nominations: DataFrame) -> DataFrame:
    """Drop rows with any missing raw value (credits and image included), lower-case text and
    keep year, title, category, nominee, artist and winner.  Repeats are kept."""
    return lowercase_text(complete_nominations(nominations)).select(*AWARD_COLUMNS)


def replace_and_read_back(
    spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, split_column: str | None = None
) -> DataFrame:
    """Replace a database table with the rows and read the whole table back, in ranges of `split_column` if given."""
    replace_table(df, url, table, properties)
    back = read_whole_table(spark, url, table, properties, split_column)
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns])


def seed_awards(
    spark: SparkSession,
    csv_path: str,
    url: str,
    table: str = AWARDS_TABLE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load the raw nominations CSV, one file or several (read by their header; quoted commas, quotes and line breaks
    kept) into a database table, null tokens turned into NULL.  Fails on a missing, empty or
    malformed file; logs the row count and each column's non-null count."""
    raw = read_csv(spark, csv_path, NOMINATIONS_SCHEMA)
    rows = nominations_null_tokens(raw)
    info = column_info(rows, table).collect()
    total = info[0]["non_null"] + info[0]["nulls"] if info else 0
    log.info("seed %s: %d rows; non-null per column: %s", table, total,
             {r["column_name"]: r["non_null"] for r in info})
    return replace_and_read_back(spark, rows, url, table, properties, split_column="year")


# White space as Unicode defines it, for credits that hold no-break spaces and line breaks.
EDGE_SPACE = r"^[\s\x1c-\x1f\x85\p{Z}]+|[\s\x1c-\x1f\x85\p{Z}]+\z"


def credited_workers(nominations: DataFrame) -> DataFrame:
    """One row per nomination, worker and role, from credits like 'name, role; name, role'.

    A remark in parentheses at an item's end is dropped.  What follows the last comma is the role;
    an item without a comma has none.  A pair that one credits text repeats counts once.
    """
    rows = lowercase_text(nulls_from_tokens(nominations))
    strip = lambda text: F.regexp_replace(text, EDGE_SPACE, "")
    items = F.transform(F.split("workers", ";"), lambda item: F.regexp_replace(strip(item), r"\([^(]*\)\z", ""))

    def pair(item):
        comma = item.contains(",")
        worker = F.when(comma, F.regexp_replace(item, r",[^,]*\z", "")).otherwise(item)
        return F.struct(strip(worker).alias("worker"), F.when(comma, strip(F.regexp_extract(item, r",([^,]*)\z", 1))).alias("role"))

    pairs = F.array_distinct(F.transform(F.filter(items, lambda item: strip(item) != ""), pair))
    kept = ["year", "title", "category", "nominee", "artist", "winner"]
    return rows.select(*kept, F.explode(pairs).alias("p")).select(*kept, "p.worker", "p.role")


def load_award_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Nominations from award CSV files whose columns come in any order, with times as UTC instants.

    Files that lack a column go to `quarantine`/files with the names they lack, and rows with an
    unreadable time, year or winner to `quarantine`/rows.  Fails if the folder has no CSV file.
    """
    times = {c: parse_offset_time(F.col(c)) for c in ("published_at", "updated_at")}
    schema = T.StructType([T.StructField(f.name, T.TimestampType() if f.name in times else f.dataType) for f in NOMINATIONS_SCHEMA])
    intake = read_by_header(spark, folder, schema, times)
    intake.rejected_files.write.mode("overwrite").json(f"{quarantine}/files")
    intake.unreadable_rows.write.mode("overwrite").json(f"{quarantine}/rows")
    for row in intake.rejected_files.collect():
        log.warning("rejected %s: lacks %s", row["source_file"], ", ".join(row["missing"]))
    return intake.rows
