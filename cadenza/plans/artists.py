"""Artist records from landed API responses: listing, batching, flattening and cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import parse_partial_date
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.functions.text import lowercase_text, text_columns
from cadenza.sources.responses import (
    ARTIST_COLUMNS, counted_pages, detail_record, latest_details, listed_artists,
)

WINDOW_START = 150
WINDOW_SIZE = 2000


def artist_window(pages: DataFrame, start: int = WINDOW_START, n: int = WINDOW_SIZE) -> DataFrame:
    """One run's batch: at most n listed artists in page order from absolute position start.

    Each offset counts once, using its earliest counted landing (ties: the smaller body).
    The limit is the feature here: Spark keeps n candidates per task before ranking.
    """
    first = counted_pages(pages).groupBy("page_offset").agg(F.min(F.struct("fetched_at", "body")).alias("_p"))
    chosen = first.select(
        "page_offset", F.lit(200).alias("status"), F.col("_p.fetched_at").alias("fetched_at"),
        F.col("_p.body").alias("body"),
    )
    entries = listed_artists(chosen).filter(F.col("page_offset") + F.col("position") >= F.lit(start))
    order = [F.col("page_offset").asc(), F.col("position").asc()]
    top = entries.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "page_offset", "position", "artist_id", "name")


def flatten_artists(pages: DataFrame, details: DataFrame) -> DataFrame:
    """The twelve-column artists table: one row per listing of the whole search listing that
    has a usable detail document (latest counted fetch per id).  Listings without one vanish
    and repeated listings repeat."""
    listing = listed_artists(pages).select(F.col("artist_id").alias("_listed_id"))
    docs = latest_details(details)
    joined = listing.join(docs, listing["_listed_id"] == docs["id"], "inner")
    return joined.select(*detail_record())


def flatten_artist_window(
    pages: DataFrame, details: DataFrame, start: int = WINDOW_START, n: int = WINDOW_SIZE
) -> DataFrame:
    """The extraction run over one batch: each chosen artist with its detail document, by rank."""
    chosen = artist_window(pages, start, n).select("rank", F.col("artist_id").alias("_listed_id"))
    docs = latest_details(details)
    joined = chosen.join(docs, chosen["_listed_id"] == docs["id"], "inner")
    return joined.select("rank", *detail_record())


def extracted_artists(flat: DataFrame) -> DataFrame:
    """Flattened artists as a later CSV read would see them: null tokens become NULL, so the
    'N/A' defaults, empty strings and the country code 'NA' are missing."""
    return nulls_from_tokens(flat)


def clean_artists(flat: DataFrame) -> DataFrame:
    """Require id and name, keep one row per id (a two-phase aggregate), lower-case text,
    parse the partial dates, and finally turn any remaining 'n/a' text into ''."""
    rows = extracted_artists(flat).na.drop(subset=["artist_id", "name"])
    # rows of one id normally carry the same document; otherwise the smallest row wins
    others = [c for c in rows.columns if c != "artist_id"]
    rows = rows.groupBy("artist_id").agg(F.min(F.struct(*others)).alias("_r")).select("artist_id", "_r.*")
    rows = lowercase_text(rows)
    rows = rows.withColumns({
        "begin_date": parse_partial_date(F.col("begin_date")),
        "end_date": parse_partial_date(F.col("end_date")),
    })
    rows = rows.withColumns({
        c: F.when(F.col(c) == F.lit("n/a"), F.lit("")).otherwise(F.col(c)) for c in text_columns(rows)
    })
    return rows.select(*ARTIST_COLUMNS)


def artist_date_problems(flat: DataFrame) -> DataFrame:
    """(artist_id, column_name, value, problem, cleaned) for begin and end dates that charts would misplace.

    A full date is exactly yyyy-MM-dd and a real day.  problem is 'partial' for a real year or month,
    'invalid' for other text, or 'before begin' for a full end date before the full begin date;
    cleaned is the date that cleaning makes of the text.
    """
    rows = extracted_artists(flat).where("artist_id is not null").select("artist_id", "begin_date", "end_date")
    full = lambda c: F.when(F.char_length(c) == 10, parse_partial_date(F.col(c)))

    def entry(c: str, more: Column) -> Column:
        cleaned = parse_partial_date(F.col(c))
        problem = F.when(F.col(c).isNull(), None).when(cleaned.isNull(), "invalid").when(full(c).isNull(), "partial").otherwise(more)
        return F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), problem.alias("problem"), cleaned.alias("cleaned"))

    before = F.when(full("end_date") < full("begin_date"), "before begin")
    entries = F.explode(F.array(entry("begin_date", F.lit(None).cast("string")), entry("end_date", before)))
    return rows.select("artist_id", entries.alias("e")).select("artist_id", "e.*").where("problem is not null").distinct()
