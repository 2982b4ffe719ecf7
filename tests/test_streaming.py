"""The artist upsert stream gives the same table however responses are batched or restarted,
and equals a brute-force pick of the latest usable response per artist."""

import json

import pandas as pd
from pyspark.sql import functions as F

from cadenza.functions.json import is_json_object
from cadenza.plans.artists import clean_artists
from cadenza.sources.responses import detail_record
from cadenza.sources.tables import ARTIST_DETAILS, read_table
from cadenza.streaming.artist_details import current_artists, start_artist_stream


def _land(rows, columns, folder, name):
    import os

    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(rows, columns=columns).astype({"status": "int32"}).to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us", index=False)


def _run(spark, landing, base):
    q = start_artist_stream(spark, landing, f"{base}/table", f"{base}/checkpoint", pattern="*.parquet")
    q.awaitTermination()
    return current_artists(spark, f"{base}/table")


def _brute_force(spark, details):
    pdf = details.toPandas()
    pdf["order"] = range(len(pdf))
    usable = []
    for _, r in pdf.iterrows():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            usable.append((doc.get("id"), r["fetched_at"], r["order"], r["id"], r["status"], r["body"]))
    best = {}
    for key, fetched, order, rid, status, body in usable:
        if key not in best or (fetched, order) > best[key][:2]:
            best[key] = (fetched, order, rid, status, body)
    chosen = pd.DataFrame([(v[2], v[3], v[0], v[4]) for v in best.values()], columns=["id", "status", "fetched_at", "body"])
    df = spark.createDataFrame(chosen, details.schema)
    return clean_artists(df.select(*detail_record()))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_matches_brute_force_and_batching(spark, data_root, tmp_path):
    details = read_table(spark, f"{data_root}/odd", ARTIST_DETAILS)
    rows = [tuple(r) for r in details.collect()]
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    # landed in three files over three runs, the query stopped and resumed in between
    landing = str(tmp_path / "landing")
    for i, part in enumerate(thirds):
        _land(part, details.columns, landing, f"part{i}")
        incremental = _run(spark, landing, str(tmp_path / "stream_a"))
    rerun = _run(spark, landing, str(tmp_path / "stream_a"))  # nothing new: same table
    # all at once
    landing_b = str(tmp_path / "landing_b")
    for i, part in enumerate(thirds):
        _land(part, details.columns, landing_b, f"part{i}")
    at_once = _run(spark, landing_b, str(tmp_path / "stream_b"))
    expected = _brute_force(spark, details)
    assert _rows(incremental) == _rows(at_once) == _rows(rerun) == _rows(expected)
    assert incremental.groupBy("artist_id").count().filter(F.col("count") > 1).count() == 0
    usable = details.filter((F.col("status") == 200) & is_json_object(F.col("body"))).count()
    assert 0 < incremental.count() <= usable


def test_of_equal_fetch_times_the_later_file_counts_whenever_it_was_written(spark, tmp_path):
    import datetime as dt
    import os

    landing, at = str(tmp_path / "landing"), dt.datetime(2025, 1, 6)
    for i, name in enumerate(["first", "second"]):  # made-up responses for one artist
        _land([("x", 200, at, json.dumps({"id": "x", "name": name}))], ["id", "status", "fetched_at", "body"], landing, f"part{i}")
    os.utime(f"{landing}/part1.parquet", (1_000_000_000,) * 2)  # parts written in parallel end in any order
    assert [r.name for r in _run(spark, landing, str(tmp_path / "stream")).collect()] == ["second"]
