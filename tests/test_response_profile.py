"""Profiles built up from landed files equal one made anew from all rows."""

import pytest
from pyspark.sql import functions as F

from cadenza.functions.nulls import nulls_from_tokens
from cadenza.sources.folded import FoldedTable
from cadenza.sources.responses import parsed_details
from cadenza.sources.tables import ARTIST_DETAILS, read_table
from cadenza.streaming.response_profile import PROFILED, daily_profile, merged, start_profile_stream


def plain_profile(details):
    """The same from all rows at once, with exact distinct counts."""
    rows = nulls_from_tokens(parsed_details(details)).withColumn("day", F.to_date("fetched_at")).collect()
    out = {}
    for day in {r.day for r in rows}:
        for c in PROFILED:
            own, so_far = [r[c] for r in rows if r.day == day], [r[c] for r in rows if r.day <= day]
            known = {v for v in so_far if v is not None}
            out[day, c] = (len(own), own.count(None), len(so_far), so_far.count(None), min(known, default=None), max(known, default=None), len(known))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profiles_grow_with_what_lands(spark, data_root, tmp_path, folder):
    details = read_table(spark, f"{data_root}/{folder}", ARTIST_DETAILS)
    landing, base = str(tmp_path / "landing"), str(tmp_path / "profile")
    late = F.pmod(F.xxhash64("body"), F.lit(3)) == 0  # some responses of every day land in a later file
    for part in (details.where(~late | late.isNull()), details.where(late)):
        part.coalesce(1).write.mode("append").parquet(landing)
        start_profile_stream(spark, landing, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    found = {(r.day, r.column_name): tuple(r)[2:] for r in daily_profile(spark, f"{base}/table").collect()}
    expected = plain_profile(details)
    assert {k: v[:-1] for k, v in found.items()} == {k: v[:-1] for k, v in expected.items()}
    assert all(abs(found[k][-1] - n) <= max(1, 0.05 * n) for k, (*_, n) in expected.items())


def test_a_batch_counts_once_also_after_its_fold(spark, tmp_path):
    from cadenza.streaming.response_profile import summaries

    row = [("x", 200, "2025-01-06", '{"id": "x"}')]
    batch = summaries(spark.createDataFrame(row, "id string, status int, at string, body string").withColumn("fetched_at", F.col("at").cast("timestamp_ntz")))
    table = FoldedTable(spark, str(tmp_path / "t"), merged, fold_every=2)
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.write(batch, batch_id)
    assert {r.rows for r in table.read().collect()} == {3}
    assert daily_profile(spark, str(tmp_path / "none")).count() == 0
