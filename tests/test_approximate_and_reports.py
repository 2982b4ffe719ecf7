"""Queries without reference SQL, checked against exact computations on the same rows."""

from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans import tracks as tr
from cadenza.sources.tables import TRACK_NUMERIC, TRACK_TEXT, TRACKS, read_table


def test_approx_distinct_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    nf = tr.null_free_tracks(read_table(spark, d, TRACKS))
    exact = nf.agg(*[F.count_distinct(c).alias(c) for c in TRACK_TEXT]).collect()[0]
    for r in jobs.approx_distinct_text(spark, d).collect():
        assert abs(r.approx_unique - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_approx_quartiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    nf = tr.null_free_tracks(read_table(spark, d, TRACKS))
    pdf = nf.select(*TRACK_NUMERIC).toPandas()
    for r in jobs.approx_track_quartiles(spark, d).collect():
        values = pdf[r.column_name].astype(float).sort_values().to_numpy()
        n = len(values)
        assert r.value in set(values)
        below = int((values < r.value).sum())
        upto = int((values <= r.value).sum()) - 1
        target = r.q * (n - 1)
        nearest = min(abs(target - below), abs(target - upto)) if not below <= target <= upto else 0
        assert nearest <= 0.001 * n


def test_fanout_sums_to_merged_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    fanout = jobs.join_key_fanout(spark, d).agg(F.sum("merged_rows")).collect()[0][0]
    steps = [r.rows for r in jobs.merge_row_counts(spark, d).collect()]
    assert steps == sorted(steps)
    assert fanout == steps[-1] == jobs.merge_sources(spark, d).count()


def test_reports_have_their_sections(spark, data_root):
    d = f"{data_root}/sf0.001"
    expect = {
        "profile_tracks": {"head", "shape", "columns", "duplicates", "numbers", "text", "outliers",
                           "top_values", "explicit", "popularity_histogram", "popularity_density", "correlations"},
        "profile_awards": {"head", "shape", "columns", "duplicates", "times_utc", "year", "per_year",
                           "top_values", "year_histogram"},
        "profile_artists": {"head", "shape", "types", "columns", "duplicates", "distinct", "times",
                            "type_counts", "country_counts", "top_genres"},
    }
    for name, sections in expect.items():
        report = getattr(jobs, name)(spark, d)
        assert report.columns == ["section", "item", "metric", "value"]
        assert sections <= {r.section for r in report.select("section").distinct().collect()}, name


def test_profile_tracks_agrees_with_the_single_queries(spark, data_root):
    d = f"{data_root}/odd"
    report = jobs.profile_tracks(spark, d).cache()
    section = lambda name, metric: {r["item"]: r["value"] for r in report.filter((F.col("section") == name) & (F.col("metric") == metric)).collect()}
    described = jobs.describe_track_numbers(spark, d).collect()
    assert {k: float(v) for k, v in section("numbers", "p50").items()} == {r.column_name: r.p50 for r in described}
    boxes = jobs.track_box_stats(spark, d).collect()
    assert {k: float(v) for k, v in section("box_plots", "upper_whisker").items()} == {r.column_name: r.upper_whisker for r in boxes}
    bins = jobs.numeric_histograms(spark, d).collect()
    assert {k: int(v) for k, v in section("histograms", "rows").items()} == {f"{r.column_name}#{r.bin}": r["rows"] for r in bins}
    for name, query in (("rows_with_nulls", jobs.null_track_rows), ("duplicated_rows", jobs.duplicated_track_rows)):
        listed = section(name, "row")
        assert listed and {int(k) for k in listed} == {r.row_no for r in query(spark, d).collect()}
    report.unpersist()


def test_reports_describe_text_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    awards = jobs.profile_awards(spark, d).cache()
    top = awards.filter((F.col("section") == "text") & (F.col("item") == "artist")).collect()
    first = awards.filter((F.col("section") == "top_values") & (F.col("item") == "nominations.artist#1")).collect()
    text, ranked = {r["metric"]: r["value"] for r in top}, {r["metric"]: r["value"] for r in first}
    assert (text["top"], text["freq"]) == (ranked["value"], ranked["rows"])
    awards.unpersist()
    types = jobs.profile_artists(spark, d).filter("section = 'text' AND item = 'type' AND metric = 'count'").collect()
    assert int(types[0]["value"]) == sum(r["rows"] for r in jobs.artist_type_counts(spark, d).collect())
