"""Landed artist-API responses: search pages and per-artist detail documents.

Responses are fetched by a crawler and landed as rows (request, status, fetch time, body).
These readers turn them into relational rows, skipping failed or unusable responses and
reporting why a response was skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.json import is_json_object, parse_detail_body, parse_search_body, joined_names, names_of

OK_STATUS = 200


def _search_parsed(pages: DataFrame) -> DataFrame:
    return pages.withColumn("_ok_json", is_json_object(F.col("body"))).withColumn(
        "_parsed", F.when(F.col("_ok_json"), parse_search_body(F.col("body")))
    )


def counted_pages(pages: DataFrame) -> DataFrame:
    """Search pages that returned 200 and a JSON object holding an `artists` array."""
    p = _search_parsed(pages.filter(F.col("status") == OK_STATUS))
    return p.filter(F.col("_ok_json") & F.col("_parsed.artists").isNotNull())


def listed_artists(pages: DataFrame) -> DataFrame:
    """One row per artist entry of every counted page, text copied exactly.

    A page landed twice lists its artists twice, and an artist shown on two pages appears
    twice; choosing one landing per offset is the job of `artist_window`.
    """
    entries = counted_pages(pages).select(
        "page_offset",
        F.col("fetched_at").alias("page_fetched_at"),
        F.posexplode("_parsed.artists").alias("position", "a"),
    )
    return entries.select(
        "page_offset",
        "page_fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("a.id").alias("artist_id"),
        F.col("a.name").alias("name"),
        F.col("a.`sort-name`").alias("sort_name"),
        F.col("a.type").alias("type"),
        F.col("a.country").alias("country"),
        F.col("a.score").alias("score"),
    )


def counted_details(details: DataFrame) -> DataFrame:
    """Detail responses that returned 200 and a body that parses as a JSON object."""
    return details.filter((F.col("status") == OK_STATUS) & is_json_object(F.col("body")))


def latest_details(details: DataFrame) -> DataFrame:
    """Per requested id, the counted detail fetched last (ties: the greater body text).

    A two-phase aggregate: each task keeps one candidate per id before the shuffle, so an
    id fetched many times never gathers its copies in one place.
    """
    best = counted_details(details).groupBy("id").agg(
        F.max(F.struct("fetched_at", "body")).alias("_best")
    )
    return best.select("id", F.col("_best.fetched_at").alias("fetched_at"), F.col("_best.body").alias("body"))


def parsed_details(details: DataFrame) -> DataFrame:
    """Typed fields of every counted detail, NULL where a key is absent or null."""
    d = counted_details(details).withColumn("j", parse_detail_body(F.col("body")))
    empty = F.array().cast("array<string>")
    return d.select(
        "id",
        "fetched_at",
        F.col("j.id").alias("artist_id"),
        F.col("j.name").alias("name"),
        F.col("j.`sort-name`").alias("sort_name"),
        F.col("j.type").alias("type"),
        F.col("j.country").alias("country"),
        F.col("j.`begin-area`.name").alias("begin_area"),
        F.col("j.`life-span`.begin").alias("begin_date"),
        F.col("j.`life-span`.end").alias("end_date"),
        F.coalesce(names_of(F.col("j.genres"), "name"), empty).alias("genre_names"),
        F.coalesce(names_of(F.col("j.tags"), "name"), empty).alias("tag_names"),
        F.coalesce(names_of(F.col("j.`release-groups`"), "title"), empty).alias("release_group_titles"),
    )


ARTIST_COLUMNS = (
    "artist_id", "name", "sort_name", "type", "country", "begin_area", "begin_date",
    "end_date", "genres", "tags", "release_groups", "timestamp",
)


def detail_record(body: str = "body", fetched_at: str = "fetched_at") -> list:
    """The twelve artist-table columns built from a detail body, with the crawler's defaults:
    '' for a missing id, name, sort name or type; 'N/A' for a missing country, area or date;
    list fields joined by ', ' ('' when missing); the fetch time as `timestamp`."""
    j = parse_detail_body(F.col(body))
    na = F.lit("N/A")
    return [
        F.coalesce(j.getField("id"), F.lit("")).alias("artist_id"),
        F.coalesce(j.getField("name"), F.lit("")).alias("name"),
        F.coalesce(j.getField("sort-name"), F.lit("")).alias("sort_name"),
        F.coalesce(j.getField("type"), F.lit("")).alias("type"),
        F.coalesce(j.getField("country"), na).alias("country"),
        F.coalesce(j.getField("begin-area").getField("name"), na).alias("begin_area"),
        F.coalesce(j.getField("life-span").getField("begin"), na).alias("begin_date"),
        F.coalesce(j.getField("life-span").getField("end"), na).alias("end_date"),
        joined_names(j.getField("genres"), "name").alias("genres"),
        joined_names(j.getField("tags"), "name").alias("tags"),
        joined_names(j.getField("release-groups"), "title").alias("release_groups"),
        F.col(fetched_at).alias("timestamp"),
    ]


def skipped_responses(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Every landed response that yields no data, with the reason: 'status', 'unparseable'
    or (search pages only) 'no_artists'."""
    p = _search_parsed(pages)
    page_reason = (
        F.when(F.col("status") != OK_STATUS, F.lit("status"))
        .when(~F.col("_ok_json"), F.lit("unparseable"))
        .when(F.col("_parsed.artists").isNull(), F.lit("no_artists"))
    )
    skipped_pages = p.select(
        F.lit("search_pages").alias("source"),
        F.col("page_offset").cast("string").alias("request"),
        "fetched_at",
        "status",
        page_reason.alias("reason"),
    )
    detail_reason = (
        F.when(F.col("status") != OK_STATUS, F.lit("status"))
        .when(~is_json_object(F.col("body")), F.lit("unparseable"))
    )
    skipped_details = details.select(
        F.lit("artist_details").alias("source"),
        F.col("id").alias("request"),
        "fetched_at",
        "status",
        detail_reason.alias("reason"),
    )
    return skipped_pages.unionByName(skipped_details).filter(F.col("reason").isNotNull())
