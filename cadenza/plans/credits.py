"""Credited artists: each name in a track's credit text, with the awards and records that bear it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.labels import POPULARITY_LABELS
from cadenza.functions.nulls import token_to_null
from cadenza.functions.text import normalize_key, split_tokens
from cadenza.operators.near_text import one_edit_pairs

POPULAR = POPULARITY_LABELS[-2:]


def name_of(text: Column) -> Column:
    """The name as names are compared: lower-cased and without white space at its ends; null for a placeholder."""
    return token_to_null(normalize_key(text))


def _each_name(names: Column) -> Column:
    return F.explode(F.array_distinct(F.filter(names, lambda n: n.isNotNull())))


def credited_names(tracks: DataFrame) -> DataFrame:
    """(artist, popularity_category): each clean track once for every name in its credit text."""
    return tracks.select(_each_name(F.transform(split_tokens(F.col("artists"), ";"), name_of)).alias("artist"), "popularity_category")


def artist_scorecard(tracks: DataFrame, awards: DataFrame, records: DataFrame) -> DataFrame:
    """One row per credited name: its tracks, nominations, wins, award years, records and countries.

    A nomination counts once for a name, also if both its artist and its nominee bear it.  Each side
    is counted per name before the joins, so that a popular name is one row in all of them.
    """
    credits = credited_names(tracks).groupBy("artist").agg(
        F.count("*").alias("tracks"), F.count_if(F.col("popularity_category").isin(*POPULAR)).alias("popular_tracks")
    )
    nominated = awards.select(_each_name(F.array(name_of(F.col("artist")), name_of(F.col("nominee")))).alias("name"), "year", "winner")
    nominations = nominated.groupBy(F.col("name").alias("artist")).agg(
        F.count("*").alias("nominations"), F.count_if("winner").alias("wins"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    known = records.groupBy(name_of(F.col("name")).alias("artist")).agg(
        F.count("*").alias("records"), F.array_sort(F.collect_set("country")).alias("countries")
    )
    none = F.lit(0).cast("long")
    return credits.join(nominations, "artist", "left").join(known, "artist", "left").select(
        "artist", "tracks", "popular_tracks", F.coalesce("nominations", none).alias("nominations"), F.coalesce("wins", none).alias("wins"),
        "first_year", "last_year", F.coalesce("records", none).alias("records"), F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
    )


def known_names(awards: DataFrame, records: DataFrame) -> DataFrame:
    """(source, candidate): the distinct names that tracks can be matched with, by where they stand."""
    sources = {"nominations.artist": (awards, "artist"), "nominations.nominee": (awards, "nominee"), "artists.name": (records, "name")}
    parts = [rows.select(F.lit(source).alias("source"), name_of(F.col(c)).alias("candidate")) for source, (rows, c) in sources.items()]
    return parts[0].union(parts[1]).union(parts[2]).where(F.col("candidate").isNotNull()).distinct()


def near_match_artists(tracks: DataFrame, awards: DataFrame, records: DataFrame) -> DataFrame:
    """Credited names that no name of a source equals, with the names there that are one character off."""
    names = known_names(awards, records)
    credits = credited_names(tracks).groupBy("artist").agg(F.count("*").alias("tracks"))
    sources = F.array(*map(F.lit, ("nominations.artist", "nominations.nominee", "artists.name")))
    asked = credits.select(F.explode(sources).alias("source"), "artist", "tracks")
    unmatched = asked.join(names.withColumnRenamed("candidate", "artist"), ["source", "artist"], "left_anti")
    return one_edit_pairs(unmatched, names, "artist", "candidate", within=["source"]).select("source", "artist", "candidate", "tracks")
