"""The four raw tables of the music dataflow, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRACKS = "tracks"
NOMINATIONS = "nominations"
SEARCH_PAGES = "search_pages"
ARTIST_DETAILS = "artist_details"
RAW_TABLES = (TRACKS, NOMINATIONS, SEARCH_PAGES, ARTIST_DETAILS)

TRACKS_SCHEMA = T.StructType(
    [T.StructField("row_no", T.LongType()), T.StructField("track_id", T.StringType()),
     T.StructField("artists", T.StringType()), T.StructField("album_name", T.StringType()),
     T.StructField("track_name", T.StringType()), T.StructField("popularity", T.LongType()),
     T.StructField("duration_ms", T.LongType()), T.StructField("explicit", T.BooleanType()),
     T.StructField("danceability", T.DoubleType()), T.StructField("energy", T.DoubleType()),
     T.StructField("key", T.IntegerType()), T.StructField("loudness", T.DoubleType()),
     T.StructField("mode", T.IntegerType()), T.StructField("speechiness", T.DoubleType()),
     T.StructField("acousticness", T.DoubleType()),
     T.StructField("instrumentalness", T.DoubleType()),
     T.StructField("liveness", T.DoubleType()), T.StructField("valence", T.DoubleType()),
     T.StructField("tempo", T.DoubleType()), T.StructField("time_signature", T.IntegerType()),
     T.StructField("track_genre", T.StringType())]
)

NOMINATIONS_SCHEMA = T.StructType(
    [T.StructField("year", T.LongType()), T.StructField("title", T.StringType()),
     T.StructField("published_at", T.StringType()), T.StructField("updated_at", T.StringType()),
     T.StructField("category", T.StringType()), T.StructField("nominee", T.StringType()),
     T.StructField("artist", T.StringType()), T.StructField("workers", T.StringType()),
     T.StructField("img", T.StringType()), T.StructField("winner", T.BooleanType())]
)

SEARCH_PAGES_SCHEMA = T.StructType(
    [T.StructField("page_offset", T.LongType()), T.StructField("status", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType())]
)

ARTIST_DETAILS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("status", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType())]
)

SCHEMAS = {
    TRACKS: TRACKS_SCHEMA,
    NOMINATIONS: NOMINATIONS_SCHEMA,
    SEARCH_PAGES: SEARCH_PAGES_SCHEMA,
    ARTIST_DETAILS: ARTIST_DETAILS_SCHEMA,
}

# Numeric and text columns of a track row that the profiles describe (row_no is an id).
TRACK_NUMERIC = (
    "popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
)
TRACK_TEXT = ("track_id", "artists", "album_name", "track_name", "track_genre")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table with the columns and types that its files have."""
    return spark.read.parquet(table_path(base_dir, name))


def schema_drift(found: T.StructType, expected: T.StructType) -> list[str]:
    """What keeps a stored table from being read: expected columns that are missing or of another type."""
    types = {f.name: f.dataType.simpleString() for f in found.fields}
    return [
        f"{f.name} {f.dataType.simpleString()} is {types.get(f.name, 'missing')}"
        for f in expected.fields
        if types.get(f.name) != f.dataType.simpleString()
    ]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The documented columns of one raw table; fails if one is missing or has another type."""
    table = stored_table(spark, base_dir, name)
    if drift := schema_drift(table.schema, SCHEMAS[name]):
        raise ValueError(f"table {name} in {base_dir}: {'; '.join(drift)}")
    return table.select(*SCHEMAS[name].names)
