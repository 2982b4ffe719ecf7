"""Tables, dates, times and JSON that drift from what is documented are noticed, and streams read any table layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.functions.dates import parse_partial_date, parse_utc_timestamp
from cadenza.functions.json import is_json_object
from cadenza.plans.awards import credited_workers
from cadenza.sources.tables import ARTIST_DETAILS, NOMINATIONS, NOMINATIONS_SCHEMA, RAW_TABLES, read_table


def _values(spark, column, texts):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(column(F.col("t"))).collect()]


def test_text_behind_a_value_is_noticed(spark):
    bodies = ['{"id": "x"}', ' {"id": "x"}\n', '{"id": "x"} junk', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "[]", "{", None]
    assert _values(spark, is_json_object, bodies) == [True, True] + [False] * 6
    assert _values(spark, parse_partial_date, ["1985", "1985\n", "1985-02\n", "1985-02-03"]) == [dt.date(1985, 1, 1), None, None, dt.date(1985, 2, 3)]


@pytest.mark.parametrize("text", ["2019", "2019-02-01T10:00:00", "T10:00", "2019-02-01", "2019-02-01T10:00:00+01:00\n"])
def test_times_need_a_date_and_an_offset(spark, text):
    with pytest.raises(Exception, match="unparseable timestamp"):
        _values(spark, parse_utc_timestamp, [text])


def test_times_with_offsets_are_read(spark):
    texts = ["2019-02-01T10:00:00-08:00", "2019-02-01T18:00:00Z", None]
    assert _values(spark, lambda t: F.unix_seconds(parse_utc_timestamp(t)), texts) == [1549044000, 1549044000, None]


def test_a_drifted_table_fails_and_shows_in_the_census(spark, data_root, tmp_path):
    for name in RAW_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    census = {(r.table_name, r.data_type): r.columns for r in jobs.column_type_census(spark, str(tmp_path)).collect()}
    table = spark.read.parquet(f"{tmp_path}/{NOMINATIONS}.parquet").cache()
    drifted = table.drop("workers").withColumn("year", F.col("year").cast("string")).withColumn("region", F.lit("x"))
    drifted.write.parquet(f"{tmp_path}/drifted/{NOMINATIONS}.parquet")
    with pytest.raises(ValueError, match="year bigint is string; workers string is missing"):
        read_table(spark, f"{tmp_path}/drifted", NOMINATIONS)
    table.withColumn("region", F.lit("x")).write.mode("overwrite").parquet(f"{tmp_path}/{NOMINATIONS}.parquet")
    found = {(r.table_name, r.data_type): r.columns for r in jobs.column_type_census(spark, str(tmp_path)).collect()}
    assert found == census | {(NOMINATIONS, "string"): census[NOMINATIONS, "string"] + 1}
    assert read_table(spark, str(tmp_path), NOMINATIONS).columns == NOMINATIONS_SCHEMA.names


def test_stream_reads_a_table_of_part_files_like_a_single_file(spark, data_root, tmp_path):
    single = jobs.stream_artist_details(spark, f"{data_root}/sf0.001")
    table = spark.read.parquet(f"{data_root}/sf0.001/{ARTIST_DETAILS}.parquet")
    table.repartitionByRange(4, "fetched_at").write.parquet(f"{tmp_path}/{ARTIST_DETAILS}.parquet")
    parts = jobs.stream_artist_details(spark, str(tmp_path))
    ids = lambda rows: sorted(r.artist_id for r in rows.select("artist_id").collect())
    assert ids(parts) == ids(single) != []


def test_profile_of_merged_rows_publishes_nothing(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs.pb, "publish_merged", lambda *a, **b: pytest.fail("published"))
    assert jobs.profile_merged(spark, f"{data_root}/sf0.001").count() > 0


def test_credits_are_split_into_workers_and_roles(spark):
    # made-up credits
    text = "Ann Bo, producer; Ann Bo, producer ;C. Dee, Jr., engineer/mixer (credited as \"x\");;\u00a0Solo\n; (remark)"
    rows = [(2019, "t", None, None, "c", "N ", None, text, None, True), (2020, "t", None, None, "c", "n", None, "N/A", None, True)]
    found = credited_workers(spark.createDataFrame(rows, NOMINATIONS_SCHEMA)).collect()
    assert sorted((r.worker, r.role or "") for r in found) == [("ann bo", "producer"), ("c. dee, jr.", "engineer/mixer"), ("solo", "")]
    assert {r.nominee for r in found} == {"n "}


def test_lookup_compares_exactly(spark, data_root):
    found = jobs.lookup_track_rows(spark, f"{data_root}/sf0.001").select("artists").distinct().collect()
    assert [r.artists for r in found] == ["Orvelle Kade"]
    with pytest.raises(Exception, match="nothing_like_it"):
        jobs.lookup_track_rows(spark, f"{data_root}/sf0.001", "nothing_like_it", 1).count()
