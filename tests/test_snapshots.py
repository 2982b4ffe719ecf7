"""Day-by-day changes of the clean artists table, against snapshots built anew for each day."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cadenza.plans.snapshots import COMPARED, snapshot_changes
from cadenza.sources.responses import detail_record
from cadenza.streaming.artist_details import clean_artists_keyed

DETAILS = "id string, status int, fetched_at timestamp_ntz, body string, arrival struct<fetched_at: timestamp_ntz, row: int>"


def made_up_responses(rng, count):
    """Responses of a few artists over some days; some fail, lack a name, or write the id in capitals."""
    rows = []
    for k in range(count):
        artist = rng.choice(["a1", "A1", "b2", "b2", "c3", "d4", "n/a"])
        at = dt.datetime(2025, 1, rng.randrange(1, 9), rng.randrange(3))
        body = {"id": artist, "name": rng.choice(["Ana", "Ana", "Bo", None]), "country": rng.choice(["CO", "US"]), "life-span": {"begin": rng.choice(["1980", "x"])}}
        text = rng.choice([json.dumps(body)] * 8 + ["{broken", None, "[1]", json.dumps({"name": "No id"})])
        rows.append((artist, rng.choice([200] * 6 + [404]), at, text, (at, k)))
    return rows


def plain_changes(responses):
    """responses: (artist_key, order, artist_id, record or None), all usable."""
    days, before, out = sorted({order[0].date() for _, order, *_ in responses}), {}, set()
    for day in days:
        latest = {}
        for r in sorted((r for r in responses if r[1][0].date() <= day), key=lambda r: r[1]):
            latest[r[0]] = r
        now = {}
        for key, order, artist, record in sorted(latest.values(), key=lambda r: r[1]):
            if record is not None:
                now[artist] = record
        for artist in before.keys() | now.keys():
            old, new = before.get(artist), now.get(artist)
            columns = tuple(c for c in sorted(COMPARED) if old and new and old[c] != new[c])
            if not old or not new or columns:
                change = "changed" if old and new else "added" if new else "removed"
                out.add((day, artist, change, columns, old and old["timestamp"], new and new["timestamp"]))
        before = now
    return out


def test_changes_equal_those_between_daily_snapshots(spark):
    rows = made_up_responses(random.Random(6), 160)
    details = spark.createDataFrame(rows, DETAILS)
    usable = details.where("status = 200 and body like '{\"%}'").withColumn("artist_key", F.get_json_object("body", "$.id"))
    cleaned = clean_artists_keyed(usable.select("artist_key", "arrival", *detail_record())).collect()
    responses = [(r.artist_key, tuple(r.arrival), r.artist_id, r.asDict() if r.present else None) for r in cleaned]
    changes = snapshot_changes(details.repartition(7)).collect()
    found = {(r.day, r.artist_id, r.change, tuple(r.changed_columns), r.old_timestamp, r.new_timestamp) for r in changes}
    assert len(changes) == len(found) and found == plain_changes(responses)
    assert {r.change for r in changes} == {"added", "changed", "removed"}


def test_the_same_content_again_is_no_change(spark):
    body = json.dumps({"id": "x", "name": "Ana"})
    rows = [("x", 200, at := dt.datetime(2025, 1, day), body, (at, day)) for day in (3, 1, 2)]
    assert [(r.day.day, r.change) for r in snapshot_changes(spark.createDataFrame(rows, DETAILS)).collect()] == [(1, "added")]
    assert snapshot_changes(spark.createDataFrame([], DETAILS)).count() == 0
