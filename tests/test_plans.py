"""Physical plans stay on the JVM and read only what they need."""

from cadenza import jobs
from cadenza.plans import tracks as tr
from cadenza.sources.tables import TRACKS, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_have_no_python_evaluation(spark, data_root):
    d = f"{data_root}/sf0.001"
    for name in ("clean_tracks", "clean_awards", "clean_artists", "listed_artists", "artist_window",
                 "skipped_responses", "join_key_fanout", "duplicated_track_rows", "top_ten_values",
                 "numeric_histograms", "repeated_track_ids"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", TRACKS)
    plan = _plan(raw.groupBy("track_genre").count())
    assert "ReadSchema: struct<track_genre:string>" in plan


def test_clean_tracks_shuffles_twice_at_most(spark, data_root):
    plan = _plan(tr.clean_tracks(read_table(spark, f"{data_root}/sf0.001", TRACKS)))
    assert plan.count("Exchange hashpartitioning") <= 2


def test_top_values_limit_rows_before_the_shuffle(spark, data_root):
    df = jobs.top_ten_values(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
