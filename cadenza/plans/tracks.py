"""Track catalogue cleaning: null tokens, de-duplication, genre merging, popularity bands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.labels import POPULARITY_LABELS, POPULARITY_TITLE_LABELS, bin_label
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.functions.text import lowercase_text
from cadenza.operators.aggregate import concat_distinct
from cadenza.operators.duplicates import distinct_keep_first
from cadenza.operators.rows import drop_null_rows

ORDER = "row_no"
KEY = "track_id"
GENRE = "track_genre"


def tracks_null_tokens(tracks: DataFrame) -> DataFrame:
    """Raw track rows with null tokens in text and NaN in doubles turned into NULL."""
    return nulls_from_tokens(tracks)


def null_free_tracks(tracks: DataFrame) -> DataFrame:
    """Track rows without any missing value (row_no kept, repeated rows kept)."""
    return drop_null_rows(tracks_null_tokens(tracks))


def _grouped(rows: DataFrame, mean_name: str) -> DataFrame:
    """One row per track id: distinct genres joined in code-point order, every other column
    from the row with the smallest row_no, and the mean popularity.  A single two-phase
    aggregate: tasks combine their rows per id before the shuffle."""
    others = [c for c in rows.columns if c not in (ORDER, KEY, GENRE, "popularity")]
    grouped = rows.groupBy(KEY).agg(
        concat_distinct(GENRE).alias(GENRE),
        F.min_by(F.struct(*others), F.col(ORDER)).alias("_first"),
        F.avg("popularity").alias(mean_name),
    )
    return grouped.select(KEY, GENRE, *[F.col(f"_first.{c}").alias(c) for c in others], mean_name)


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """One row per lower-cased track id with merged genres and a popularity band.

    Steps, in the order that decides the result: null tokens; drop rows with a missing value;
    drop exact repeats (row_no aside, keeping the first); lower-case all text, ids included,
    so ids differing in case merge; group by id; label the mean popularity of the group's
    remaining rows; drop groups whose mean lies outside 0..100.  Popularity is not kept.
    """
    rows = distinct_keep_first(null_free_tracks(tracks), ORDER)
    rows = lowercase_text(rows)
    grouped = _grouped(rows, "_mean")
    label = bin_label(F.col("_mean"), labels=POPULARITY_LABELS)
    out = grouped.withColumn("popularity_category", label).drop("_mean")
    return out.filter(F.col("popularity_category").isNotNull())


def track_popularity(tracks: DataFrame) -> DataFrame:
    """Exploratory variant of clean_tracks: the mean is taken over every null-free row of an
    exact (case-sensitive) id, repeats included, and kept with a Title Case band; text keeps
    its case and no track is dropped."""
    grouped = _grouped(null_free_tracks(tracks), "popularity_mean")
    return grouped.withColumn(
        "popularity_category", bin_label(F.col("popularity_mean"), labels=POPULARITY_TITLE_LABELS)
    )


def popularity_category_counts(clean: DataFrame) -> DataFrame:
    """Clean tracks per popularity band."""
    return clean.groupBy("popularity_category").agg(F.count(F.lit(1)).alias("tracks"))


def case_only_track_ids(tracks: DataFrame) -> DataFrame:
    """Track ids that differ only in letter case: lower-cased key, number of exact spellings
    and rows (repeats included), over rows without a missing value."""
    rows = null_free_tracks(tracks)
    grouped = rows.groupBy(F.lower(KEY).alias("track_key")).agg(
        F.count_distinct(KEY).cast("int").alias("spellings"), F.count(F.lit(1)).alias("rows")
    )
    return grouped.filter(F.col("spellings") >= 2)


def track_row_fates(tracks: DataFrame) -> DataFrame:
    """What clean_tracks does with every raw row: (row_no, fate, clean_track_id).

    fate is the first that applies: 'missing value', 'exact repeat' of an earlier row, 'out of range'
    (the group's mean popularity has no band), 'kept' (the row whose values the clean track takes) or
    'merged' into that track.  clean_track_id is null for rows that no track comes from.
    """
    firsts = distinct_keep_first(null_free_tracks(tracks), ORDER).select(ORDER, F.lower(KEY).alias("id"), "popularity")
    groups = firsts.groupBy("id").agg(F.min(ORDER).alias("kept"), F.avg("popularity").alias("mean"))
    known = F.col("label").isNotNull()
    grouped = (
        firsts.join(groups.select("id", "kept", bin_label(F.col("mean"), labels=POPULARITY_LABELS).alias("label")), "id")
        .select(ORDER, F.when(~known, "out of range").when(F.col(ORDER) == F.col("kept"), "kept").otherwise("merged").alias("fate"), F.when(known, F.col("id")).alias("clean_track_id"))
    )
    rows = tracks_null_tokens(tracks)
    complete = reduce(Column.__and__, (F.col(f"`{c}`").isNotNull() for c in rows.columns))
    dropped = F.when(complete, "exact repeat").otherwise("missing value")
    return rows.select(ORDER, dropped.alias("dropped")).join(grouped, ORDER, "left").select(ORDER, F.coalesce("fate", "dropped").alias("fate"), "clean_track_id")
