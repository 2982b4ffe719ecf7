"""Edge cases of the column functions and operators, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cadenza.functions.dates import parse_partial_date, parse_timestamp, parse_utc_timestamp
from cadenza.functions.nulls import nulls_from_tokens
from cadenza.functions.text import normalize_key
from cadenza.operators import duplicates as dup
from cadenza.operators.aggregate import first_by_order, token_counts
from cadenza.operators.columns import prune_sparse_columns
from cadenza.operators.distributions import box_stats, histogram, to_long
from cadenza.operators.correlation import correlation_matrix
from cadenza.operators.quantiles import exact_quantiles


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([("NA",), ("None",), ("none",), ("na",), (" NA",), ("",)], "s string")
    got = [r.s for r in nulls_from_tokens(df).collect()]
    assert got == [None, None, "none", "na", " NA", None]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], "x double")
    assert [r.x for r in nulls_from_tokens(df).collect()] == [None, 1.5]


def test_normalize_key_strips_unicode_space(spark):
    df = spark.createDataFrame([("\tAna ",), (" Bo B　",), ("\x1fCy ",)], "s string")
    got = [r.k for r in df.select(normalize_key(F.col("s")).alias("k")).collect()]
    assert got == ["ana", "bo b", "cy"]


def test_partial_dates(spark):
    df = spark.createDataFrame([(s,) for s in ("1985", "1985-07", "1985-02-30", "n/a", "1500", "0000", "1985-13", None)], "s string")
    got = [r.d for r in df.select(parse_partial_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(1985, 1, 1), dt.date(1985, 7, 1), None, None, dt.date(1500, 1, 1), None, None, None]


def test_timestamps(spark):
    df = spark.createDataFrame([("2025-04-08t10:11:12.123456", "2020-05-19T05:10:28-07:00")], "a string, b string")
    row = df.select(parse_timestamp(F.col("a")).alias("a"), F.unix_micros(parse_utc_timestamp(F.col("b"))).alias("b")).collect()[0]
    assert row.a == dt.datetime(2025, 4, 8, 10, 11, 12, 123456)
    assert row.b == int(dt.datetime(2020, 5, 19, 12, 10, 28, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_first_value_skips_nulls(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, "b"), (1, 2, "c")], "k int, o int, v string")
    assert df.groupBy("k").agg(first_by_order("v", "o").alias("v")).collect()[0].v == "b"


def test_keep_first_keeps_the_null_row(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, "b"), (1, 2, "c")], "k int, o int, v string")
    rows = dup.keep_first_per_key(df, ["k"], "o").collect()
    assert [(r.o, r.v) for r in rows] == [(0, None)]


def test_token_counts_do_not_trim(spark):
    df = spark.createDataFrame([("pop, rock",), ("rock",)], "g string")
    plain = {r.token: r.rows for r in token_counts(df, "g").collect()}
    trimmed = {r.token: r.rows for r in token_counts(df, "g", trim=True).collect()}
    assert plain == {"pop": 1, " rock": 1, "rock": 1}
    assert trimmed == {"pop": 1, "rock": 2}


def test_quartiles_fences_and_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "x double")
    long = to_long(df, ["x"])
    q = {r.q: r.value for r in exact_quantiles(long).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    b = box_stats(long).collect()[0]
    assert (b.lower, b.upper) == (-2.75, 9.25)
    assert (b.lower_whisker, b.upper_whisker, b.outliers) == (1.0, 3.0, 1)


def test_quantiles_do_not_depend_on_the_number_of_ranges(spark):
    df = spark.createDataFrame([(float(i % 37) * 1.5 + (i % 7),) for i in range(2000)], "x double")
    long = to_long(df, ["x"])
    a = sorted(tuple(r) for r in exact_quantiles(long, (0.1, 0.25, 0.5, 0.9)).collect())
    b = sorted(tuple(r) for r in exact_quantiles(long, (0.1, 0.25, 0.5, 0.9), ranges=40).collect())
    assert a == b


def test_constant_column_correlates_as_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    got = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_constant_columns_of_any_value_and_length_correlate_as_null(spark):
    df = spark.range(1_000_000).select(F.lit(0.123).alias("a"), F.rand(1).alias("b"), F.when(F.col("id") % 2 == 0, 0.7).alias("c"))
    got = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert {k for k, v in got.items() if v is not None} == {("b", "b")}


def test_correlation_uses_pairwise_complete_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, None), (3.0, 7.0, 3.0), (4.0, 8.0, 2.0)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.corr for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    xs, ys = [1.0, 3.0, 4.0], [1.0, 3.0, 2.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    expect = cov / math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    assert got[("a", "c")] == pytest.approx(expect)
    assert got[("c", "a")] == got[("a", "c")]


def test_histogram_two_bins_last_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "value double").withColumn("column_name", F.lit("x"))
    rows = sorted((r.bin, r.rows) for r in histogram(df, 2).collect())
    assert rows == [(0, 1), (1, 2)]


def test_histogram_constant_column_is_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "value double").withColumn("column_name", F.lit("x"))
    rows = sorted((r.bin, r.lower, r.upper, r.rows) for r in histogram(df, 2).collect())
    assert rows == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


def test_prune_sparse_columns(spark):
    rows = [(i, None if i < 16 else 1, None if i < 17 else 1, None) for i in range(20)]
    df = spark.createDataFrame(rows, "id int, a int, b int, country string")
    assert prune_sparse_columns(df, 0.85, ["country"]).columns == ["id", "a", "country"]


def test_ordinal_within_key_across_slices(spark):
    rows = [("k", i) for i in range(0, 50, 3)] + [("j", i) for i in range(7)]
    df = spark.createDataFrame(rows, "key string, o long")
    got = {(r.key, r.o): r.n for r in dup.ordinal_within_key(df, "key", "o", name="n", span=4).collect()}
    for key in ("k", "j"):
        order = sorted(o for k, o in rows if k == key)
        assert [got[(key, o)] for o in order] == list(range(1, len(order) + 1))


def test_duplicated_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "a"), (3, "x", "a")], "id int, b string, c string")
    got = sorted((r.id, r.copies) for r in dup.duplicated_rows(df, ignore=["id"]).collect())
    assert got == [(1, 2), (2, 2)]


def test_unparseable_utc_timestamp_fails(spark):
    df = spark.createDataFrame([("2020-05-19T05:10:28-07:00",), ("not a time",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_utc_timestamp(F.col("s"))).collect()


def test_head_rows_in_order(spark):
    from cadenza.operators.rows import head_rows

    df = spark.createDataFrame([(i, str(i)) for i in (5, 3, 9, 1, 7, 2)], "o int, v string").repartition(3)
    assert [r.o for r in head_rows(df, "o", 3).collect()] == [1, 2, 3]


def test_strict_datetime_parses_or_fails(spark):
    from cadenza.functions.dates import parse_strict_datetime

    ok = spark.createDataFrame([("2025-01-06",), (None,)], "s string")
    got = [r.d for r in ok.select(parse_strict_datetime(F.col("s"), "yyyy-MM-dd", kind="date").alias("d")).collect()]
    assert got == [dt.date(2025, 1, 6), None]
    bad = spark.createDataFrame([("2025-13-06",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_strict_datetime(F.col("s"), "yyyy-MM-dd", kind="date")).collect()


def test_share_rounds_exact_halves_to_even(spark):
    from cadenza.operators.distributions import category_share

    # 43 of 2000 rows is exactly 2.15 %, a half that binary floating point stores below 2.15
    df = spark.createDataFrame([(i < 43,) for i in range(2000)], "flag boolean")
    got = {r.flag: r.pct for r in category_share(df, "flag").collect()}
    assert got == {True: 2.2, False: 97.8}
