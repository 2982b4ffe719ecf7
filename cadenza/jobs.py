"""Runnable jobs: one function per query, each taking (spark, data_dir).

`data_dir` is a folder holding the raw tables as Parquet (tracks, nominations, search_pages,
artist_details).  Jobs that write files put them below the session's shared checkpoint
folder (spark.checkpoint.dir); jobs that write a database use spark.cadenza.jdbc.url.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import session as ss
from cadenza.functions.dates import parse_utc_timestamp
from cadenza.operators import duplicates as dup
from cadenza.operators.aggregate import token_counts, top_k, year_counts
from cadenza.operators.columns import select_by_type
from cadenza.operators.distributions import category_share, histogram
from cadenza.operators.profile import column_info as column_info_of
from cadenza.operators.profile import describe_text, describe_times, table_shape, type_census
from cadenza.operators.rows import drop_null_rows, filter_equals, head_rows, rows_with_nulls
from cadenza.plans import artists as ar
from cadenza.plans import awards as aw
from cadenza.plans import credits as cr
from cadenza.plans import merge as mg
from cadenza.plans import profiles as pf
from cadenza.plans import publish as pb
from cadenza.plans import reports as rp
from cadenza.plans import snapshots as sn
from cadenza.plans import tracks as tr
from cadenza.sources import responses as rs
from cadenza.sources.csv import read_csv, write_csv
from cadenza.sources.tables import (
    ARTIST_DETAILS, NOMINATIONS, RAW_TABLES, SEARCH_PAGES, TRACKS, TRACKS_SCHEMA, read_table, stored_table, table_path,
)
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.streaming.artist_details import current_artists, start_artist_stream
from cadenza.streaming.response_profile import daily_profile, start_profile_stream

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs
def _tracks(spark, d):
    return read_table(spark, d, TRACKS)


def _nominations(spark, d):
    return read_table(spark, d, NOMINATIONS)


def _pages(spark, d):
    return read_table(spark, d, SEARCH_PAGES)


def _details(spark, d):
    return read_table(spark, d, ARTIST_DETAILS)


def _null_free_tracks(spark, d):
    return tr.null_free_tracks(_tracks(spark, d))


def _flat(spark, d):
    return ar.flatten_artists(_pages(spark, d), _details(spark, d))


def _clean_inputs(spark, d):
    return (
        tr.clean_tracks(_tracks(spark, d)),
        aw.clean_awards(_nominations(spark, d)),
        ar.clean_artists(_flat(spark, d)),
    )


# ---------------------------------------------------------------- tracks
def tracks_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tracks_null_tokens(_tracks(spark, data_dir))


def null_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_with_nulls(tr.tracks_null_tokens(_tracks(spark, data_dir)))


def duplicated_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dup.duplicated_rows(tr.tracks_null_tokens(_tracks(spark, data_dir)), ignore=["row_no"], name="copies")


def repeated_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _null_free_tracks(spark, data_dir).select("row_no", "track_id", "track_genre")
    numbered = dup.ordinal_within_key(rows, "track_id", "row_no", name="occurrence")
    return numbered.filter(F.col("occurrence") >= 2).select("row_no", "track_id", "track_genre", "occurrence")


def track_id_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _null_free_tracks(spark, data_dir).select("row_no", "track_id", "popularity")
    return dup.flag_repeated_key(rows, ["track_id"], "repeated")


def case_only_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.case_only_track_ids(_tracks(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.clean_tracks(_tracks(spark, data_dir))


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.track_popularity(_tracks(spark, data_dir))


def track_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.track_row_fates(_tracks(spark, data_dir))


def popularity_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.popularity_category_counts(clean_tracks(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _null_free_tracks(spark, data_dir)
    return rows.groupBy("track_genre").agg(F.count(F.lit(1)).alias("rows"))


def explicit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share(_null_free_tracks(spark, data_dir), "explicit")


def approx_distinct_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_distinct_text(_null_free_tracks(spark, data_dir))


def describe_track_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe_track_numbers(_null_free_tracks(spark, data_dir))


def describe_track_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe_track_text(_null_free_tracks(spark, data_dir))


def track_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.track_quartiles(_null_free_tracks(spark, data_dir))


def approx_track_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_track_quartiles(_null_free_tracks(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.outlier_counts(_null_free_tracks(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.track_outlier_rows(_null_free_tracks(spark, data_dir))


def track_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.track_box_stats(_null_free_tracks(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.numeric_histograms(_null_free_tracks(spark, data_dir))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.popularity_histogram(_null_free_tracks(spark, data_dir))


def repeat_cohort_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.repeat_cohort_histograms(track_id_multiplicity(spark, data_dir))


def popularity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.popularity_density(_null_free_tracks(spark, data_dir))


def track_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.track_correlations(_null_free_tracks(spark, data_dir))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tracks as a CSV folder and read it back with the declared schema."""
    folder = ss.work_path(spark, "csv_roundtrip", ss.new_run_id(), "tracks")
    write_csv(_tracks(spark, data_dir), folder)
    return tr.tracks_null_tokens(read_csv(spark, folder, TRACKS_SCHEMA))


# ---------------------------------------------------------------- awards
def clean_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return aw.clean_awards(_nominations(spark, data_dir))


def null_award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return aw.null_award_rows(_nominations(spark, data_dir))


def duplicated_award_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of complete nominations that repeat; times are equal if they name the same instant."""
    rows = aw.nominations_null_tokens(_nominations(spark, data_dir))
    utc = {c: parse_utc_timestamp(F.col(c)) for c in ("published_at", "updated_at")}
    return dup.duplicated_rows(drop_null_rows(rows.withColumns(utc)), name="copies")


def award_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = aw.complete_nominations(_nominations(spark, data_dir))
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))


def awards_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_counts(aw.complete_nominations(_nominations(spark, data_dir)), F.col("year"))


def describe_award_years(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = aw.complete_nominations(_nominations(spark, data_dir))
    return pf.award_year_stats(rows.select(F.col("year").alias("value")))


def award_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = aw.complete_nominations(_nominations(spark, data_dir))
    long = rows.select(F.lit("year").alias("g"), F.col("year").cast("double").alias("value"))
    return histogram(long, 30, groups=["g"]).drop("g")


def describe_award_times(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = aw.nominations_null_tokens(_nominations(spark, data_dir)).withColumns({
        "published_at": parse_utc_timestamp(F.col("published_at")),
        "updated_at": parse_utc_timestamp(F.col("updated_at")),
    })
    return describe_times(drop_null_rows(rows), ["published_at", "updated_at"], out_kind="timestamp")


def awards_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    url, props = ss.jdbc_settings(spark)
    return aw.replace_and_read_back(spark, _nominations(spark, data_dir), url, aw.AWARDS_TABLE, props, split_column="year")


# ---------------------------------------------------------------- artists
def listed_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.listed_artists(_pages(spark, data_dir))


def artist_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.artist_window(_pages(spark, data_dir))


def flatten_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = _flat(spark, data_dir)
    write_csv(flat, ss.work_path(spark, "outputs", "artists"))
    return flat


def flatten_artist_window(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = ar.flatten_artist_window(_pages(spark, data_dir), _details(spark, data_dir))
    write_csv(flat.drop("rank"), ss.work_path(spark, "outputs", "artist_window"))
    return flat


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.clean_artists(_flat(spark, data_dir))


def latest_artist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which artists' clean records each day's responses added, changed or removed."""
    return sn.snapshot_changes(sn.with_arrival(_details(spark, data_dir)))


def duplicated_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of extracted artist rows that repeat, as when two search pages list an artist."""
    return dup.duplicated_rows(ar.extracted_artists(_flat(spark, data_dir)), name="copies")


def check_artist_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Begin and end dates that aren't full dates, and ends before the beginning."""
    return ar.artist_date_problems(_flat(spark, data_dir))


def parsed_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.parsed_details(_details(spark, data_dir))


def skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.skipped_responses(_pages(spark, data_dir), _details(spark, data_dir))


def artist_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ar.extracted_artists(_flat(spark, data_dir))
    return rows.filter(F.col("type").isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("rows"))


def distinct_artist_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar.extracted_artists(_flat(spark, data_dir)).select("country").distinct()


def artists_per_end_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_artists(spark, data_dir)
    return year_counts(rows, F.year("end_date"), name="artists")


def top_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = token_counts(ar.extracted_artists(_flat(spark, data_dir)), "genres")
    return top_k(counts, "token", "rows", 10).select("rank", "token", "rows")


def describe_artist_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_times(clean_artists(spark, data_dir), ["begin_date", "end_date", "timestamp"])


# ---------------------------------------------------------------- all raw tables
def _raw_tokens(spark, d):
    return {name: nulls_from_tokens(read_table(spark, d, name)) for name in RAW_TABLES}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [table_shape(stored_table(spark, data_dir, n), n) for n in RAW_TABLES]
    return rp.combine(parts)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = {n: nulls_from_tokens(stored_table(spark, data_dir, n)) for n in RAW_TABLES}
    return rp.combine([column_info_of(df, n) for n, df in stored.items()])


def lookup_track_rows(spark: SparkSession, data_dir: str, column: str = "artists", value: object = "Orvelle Kade") -> DataFrame:
    """The null-free track rows whose column equals the value exactly, to check a suspicious id or artist by hand."""
    return filter_equals(_null_free_tracks(spark, data_dir), column, value)


def credited_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nomination, worker and role from the credits text."""
    return aw.credited_workers(read_table(spark, data_dir, NOMINATIONS))


def column_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = {n: stored_table(spark, data_dir, n).schema for n in RAW_TABLES}
    return type_census(spark, schemas)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, df in _raw_tokens(spark, data_dir).items():
        ignore = ["row_no"] if name == TRACKS else []
        parts.append(dup.duplicate_count(df, ignore).select(F.lit(name).alias("table_name"), "total_rows", "duplicate_rows"))
    return rp.combine(parts)


def top_ten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _null_free_tracks(spark, data_dir)
    n = aw.complete_nominations(_nominations(spark, data_dir))
    a = ar.extracted_artists(_flat(spark, data_dir))
    sources = {
        "tracks": (t, ["artists", "album_name", "track_name", "track_genre"]),
        "nominations": (n, ["category", "nominee", "artist"]),
        "artists": (a, ["country"]),
    }
    return pf.top_ten_values(sources)


# ---------------------------------------------------------------- merge and publish
def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t, a, r = _clean_inputs(spark, data_dir)
    return mg.merge_sources(spark, t, a, r, ss.work_path(spark, "merge", ss.new_run_id()))


def _stored_merge(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    """The merged rows, stored because what follows reads them several times."""
    path = ss.work_path(spark, "merge", run_id)
    return mg.stored(mg.merge_sources(spark, *_clean_inputs(spark, data_dir), path), f"{path}/merged")


def join_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.join_key_fanout(*_clean_inputs(spark, data_dir))


def artist_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.artist_match_rates(*_clean_inputs(spark, data_dir))


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.artist_scorecard(*_clean_inputs(spark, data_dir))


def near_match_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.near_match_artists(*_clean_inputs(spark, data_dir))


def merge_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = mg.stage_inputs(spark, *_clean_inputs(spark, data_dir), ss.work_path(spark, "merge", ss.new_run_id()))
    return mg.merge_row_counts(spark, *staged)


def merge_prune_report(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = mg.stage_inputs(spark, *_clean_inputs(spark, data_dir), ss.work_path(spark, "merge", ss.new_run_id()))
    return mg.merge_prune_report(*staged)


def _publish(spark: SparkSession, merged: DataFrame, run_id: str) -> DataFrame:
    url, props = ss.jdbc_settings(spark)
    return pb.publish_merged(
        merged,
        csv_dir=ss.work_path(spark, "outputs", "merged"),
        url=url,
        export_dir=ss.work_path(spark, "exports", f"merged-{run_id}"),
        properties=props,
    )


def publish_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    run_id = ss.new_run_id()
    return _publish(spark, _stored_merge(spark, data_dir, run_id), run_id)


def full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dataflow: the three sources cleaned independently, merged and pruned, then
    published to the CSV folder, the database table and a new export.  Every output but the
    export is replaced, so a rerun after a stop leaves no duplicates."""
    for name in RAW_TABLES:  # every input must exist before any output is touched
        read_table(spark, data_dir, name).schema
    run_id = ss.new_run_id()
    return _publish(spark, _stored_merge(spark, data_dir, run_id), run_id)


def profile_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner counts and countries of the merged rows as they would be published; publishes nothing."""
    return rp.profile_merged(pb.published_rows(_stored_merge(spark, data_dir, ss.new_run_id())))


# ---------------------------------------------------------------- reports
def _stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a shared input once so every section of a report reads stored rows."""
    path = ss.work_path(spark, "reports", ss.new_run_id(), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _file_order_head(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in stored order (file, then row within the file) as JSON text."""
    cols = df.columns
    ordered = df.select(
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("_at"),
        F.to_json(F.struct(*cols)).alias("row"),
    )
    first = head_rows(ordered, "_at", n)
    return first.select(F.concat_ws("#", "_at.file_path", "_at.row_index").alias("position"), "row")


def _rows_as_json(df: DataFrame, key: str) -> DataFrame:
    """Each row as JSON text beside its key, for report sections that list rows."""
    return df.select(key, F.to_json(F.struct(*df.columns)).alias("row"))


def profile_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and distribution report on raw tracks: shape, nulls, duplicates and the rows
    behind them, statistics, outliers, box plots, frequencies, histograms, density and
    correlations, as report rows."""
    raw = _tracks(spark, data_dir)
    tokens = tr.tracks_null_tokens(raw)
    nf = _stage(spark, drop_null_rows(tokens), "tracks_null_free")
    multiplicity = dup.flag_repeated_key(nf.select("row_no", "track_id", "popularity"), ["track_id"], "repeated")
    dups = dup.duplicate_count(tokens, ["row_no"])
    id_repeats = multiplicity.agg(F.count_if("repeated").alias("rows_with_repeated_id"))
    top = pf.top_ten_values({"tracks": (nf, ["artists", "album_name", "track_name", "track_genre"])})
    head = _rows_as_json(head_rows(raw, "row_no"), "row_no")
    return rp.profile_sections([
        ("head", head, "row_no"),
        ("shape", table_shape(raw, TRACKS), "table_name"),
        ("columns", column_info_of(tokens, TRACKS).drop("table_name"), "column_name"),
        ("rows_with_nulls", _rows_as_json(rows_with_nulls(tokens), "row_no"), "row_no"),
        ("duplicates", dups, None),
        ("duplicated_rows", _rows_as_json(dup.duplicated_rows(tokens, ignore=["row_no"]), "row_no"), "row_no"),
        ("repeated_ids", id_repeats, None),
        ("case_only_ids", tr.case_only_track_ids(raw).agg(F.count(F.lit(1)).alias("ids")), None),
        ("numbers", pf.describe_track_numbers(nf), "column_name"),
        ("text", pf.describe_track_text(nf), "column_name"),
        ("outliers", pf.outlier_counts(nf), "column_name"),
        ("box_plots", pf.track_box_stats(nf), "column_name"),
        ("histograms", pf.numeric_histograms(nf).withColumn(
            "item", F.concat_ws("#", "column_name", "bin")).drop("column_name", "bin"), "item"),
        ("top_values", top.withColumn("item", F.concat_ws("#", "source", "rank")).drop("source", "rank"), "item"),
        ("explicit", category_share(nf, "explicit"), "explicit"),
        ("popularity_histogram", pf.popularity_histogram(nf), "bin"),
        ("repeat_cohorts", pf.repeat_cohort_histograms(multiplicity).withColumn(
            "item", F.concat_ws("#", F.col("repeated").cast("string"), F.col("bin").cast("string"))
        ).drop("repeated", "bin"), "item"),
        ("popularity_density", pf.popularity_density(nf), "point"),
        ("correlations", pf.track_correlations(nf).withColumn(
            "item", F.concat_ws("#", "column_a", "column_b")).drop("column_a", "column_b"), "item"),
    ])


def profile_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on award nominations: shape, types, nulls, duplicates, UTC times, year
    statistics and trend, text statistics, top categories, nominees and artists, and the
    year histogram."""
    raw = _nominations(spark, data_dir)
    tokens = aw.nominations_null_tokens(raw)
    complete = _stage(spark, drop_null_rows(tokens), "nominations_complete")
    years = complete.select(F.col("year").alias("value"))
    long = complete.select(F.lit("year").alias("g"), F.col("year").cast("double").alias("value"))
    top = pf.top_ten_values({"nominations": (complete, ["category", "nominee", "artist"])})
    return rp.profile_sections([
        ("head", _file_order_head(raw), "position"),
        ("shape", table_shape(raw, NOMINATIONS), "table_name"),
        ("columns", column_info_of(tokens, NOMINATIONS).drop("table_name"), "column_name"),
        ("rows_with_nulls", rows_with_nulls(tokens).agg(F.count(F.lit(1)).alias("rows")), None),
        ("duplicates", dup.duplicate_count(tokens), None),
        ("duplicated_rows", _rows_as_json(duplicated_award_rows(spark, data_dir), "nominee"), "nominee"),
        ("times_utc", describe_award_times(spark, data_dir), "column_name"),
        ("text", describe_text(complete, select_by_type(complete, "text").columns), "column_name"),
        ("year", pf.award_year_stats(years), None),
        ("per_year", year_counts(complete, F.col("year")), "year"),
        ("top_values", top.withColumn("item", F.concat_ws("#", "source", "rank")).drop("source", "rank"), "item"),
        ("year_histogram", histogram(long, 30, groups=["g"]).drop("g"), "bin"),
    ])


def profile_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on extracted artists: shape, types, nulls, duplicates, distinct values, text and date
    statistics, type and country counts, end-year trend and top genres."""
    flat = _stage(spark, _flat(spark, data_dir), "artists_flat")
    extracted = ar.extracted_artists(flat)
    clean = ar.clean_artists(flat)
    tokens = token_counts(extracted, "genres")
    census = type_census(spark, {"artists": flat.schema}).drop("table_name")
    return rp.profile_sections([
        ("head", _file_order_head(flat), "position"),
        ("shape", table_shape(flat, "artists"), "table_name"),
        ("types", census, "data_type"),
        ("columns", column_info_of(extracted, "artists").drop("table_name"), "column_name"),
        ("duplicates", dup.duplicate_count(extracted), None),
        ("duplicated_rows", _rows_as_json(dup.duplicated_rows(extracted, name="copies"), "artist_id"), "artist_id"),
        ("date_problems", ar.artist_date_problems(flat).withColumn("item", F.concat_ws("#", "artist_id", "column_name")).drop("artist_id", "column_name"), "item"),
        ("distinct", extracted.agg(*[F.count_distinct(c).alias(c) for c in ("type", "country", "begin_area")]), None),
        ("text", describe_text(extracted, select_by_type(extracted, "text").columns), "column_name"),
        ("times", describe_times(clean, ["begin_date", "end_date", "timestamp"]), "column_name"),
        ("type_counts", extracted.groupBy("type").agg(F.count(F.lit(1)).alias("rows")), "type"),
        ("country_counts", extracted.groupBy("country").agg(F.count(F.lit(1)).alias("rows")), "country"),
        ("end_years", year_counts(clean, F.year("end_date"), name="artists"), "year"),
        ("top_genres", top_k(tokens, "token", "rows", 10).select("rank", "token", "rows"), "rank"),
    ])


# ---------------------------------------------------------------- streaming
def _landing(spark: SparkSession, data_dir: str, stream: str) -> tuple[str, str, str]:
    """Where detail responses land, a pattern for their files, and the folder of what a stream has made of them."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = table_path(data_dir, ARTIST_DETAILS)
    single = [f.rstrip("/").rsplit("/", 1)[-1] for f in spark.read.parquet(table).inputFiles()] == [table.rsplit("/", 1)[-1]]
    # a stream reads folders only: for a table that is one file, the one around it
    source, pattern = (data_dir, f"{ARTIST_DETAILS}.parquet") if single else (table, "*")
    return source, pattern, ss.work_path(spark, "streams", stream, key)


def stream_artist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the artist upsert stream over the landed detail responses in data_dir (resuming
    from its checkpoint) and return the current clean artists table."""
    source, pattern, base = _landing(spark, data_dir, "artist_details")
    start_artist_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern=pattern).awaitTermination()
    return current_artists(spark, f"{base}/table")


def daily_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the detail responses that landed since the last run and return the figures of all days."""
    source, pattern, base = _landing(spark, data_dir, "response_profile")
    start_profile_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern=pattern).awaitTermination()
    return daily_profile(spark, f"{base}/table")
