"""Properties on generated rows: exact quantiles equal numpy, histograms count every value,
cleaning does not depend on partitioning, de-duplication is idempotent."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.operators.distributions import histogram, to_long
from cadenza.operators.duplicates import distinct_keep_first
from cadenza.operators.quantiles import exact_quantile_rows
from cadenza.plans import tracks as tr
from cadenza.sources.tables import TRACKS, read_table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.integers(min_value=-50, max_value=50).map(lambda v: v / 4), min_size=1, max_size=60)


@SETTINGS
@given(values)
def test_exact_quantiles_equal_numpy(spark, xs):
    long = spark.createDataFrame([("x", v) for v in xs], "column_name string, value double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    for ranges in (1, 7):
        got = {q: v for _, q, v in exact_quantile_rows(long, probs, ranges=ranges)}
        for q in probs:
            assert abs(got[q] - float(np.quantile(xs, q))) <= 1e-9 * max(1.0, abs(got[q]))


@SETTINGS
@given(values, st.integers(min_value=1, max_value=12))
def test_histogram_counts_every_value(spark, xs, bins):
    df = spark.createDataFrame([(v,) for v in xs], "value double").withColumn("column_name", F.lit("x"))
    rows = histogram(df, bins).collect()
    assert len(rows) == bins
    assert sum(r.rows for r in rows) == len(xs)


def test_clean_tracks_ignores_partitioning(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.001", TRACKS)
    a = sorted(tuple(r) for r in tr.clean_tracks(raw).collect())
    b = sorted(tuple(r) for r in tr.clean_tracks(raw.repartition(7, "artists")).collect())
    assert a == b


def test_distinct_keep_first_is_idempotent(spark, data_root):
    raw = tr.tracks_null_tokens(read_table(spark, f"{data_root}/odd", TRACKS))
    once = distinct_keep_first(raw, "row_no")
    twice = distinct_keep_first(once, "row_no")
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_quantiles_of_long_table_cover_all_columns(spark, data_root):
    nf = tr.null_free_tracks(read_table(spark, f"{data_root}/sf0.001", TRACKS))
    rows = exact_quantile_rows(to_long(nf, ["popularity", "tempo"]), (0.5,))
    assert {k for k, _, _ in rows} == {"popularity", "tempo"}
