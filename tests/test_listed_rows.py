"""Rows that reports list to be corrected by hand, against plain loops over the same inputs."""

import datetime as dt
import re
from collections import Counter

import pytest

from cadenza import jobs
from cadenza.functions.nulls import NULL_TOKENS
from cadenza.plans.artists import artist_date_problems, extracted_artists
from cadenza.sources.responses import ARTIST_COLUMNS
from cadenza.sources.tables import NOMINATIONS, read_table


def repeated(rows):
    counts = Counter(rows)
    return Counter({(*r, n): n for r, n in counts.items() if n > 1})


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_copies_are_listed(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cells = lambda r: tuple(None if v in NULL_TOKENS else v for v in r)
    instant = lambda t: dt.datetime.fromisoformat(t).astimezone().replace(tzinfo=None)
    complete = [r for r in map(cells, read_table(spark, data_dir, NOMINATIONS).collect()) if None not in r]
    awards = repeated([(*r[:2], instant(r[2]), instant(r[3]), *r[4:]) for r in complete])
    assert Counter(map(tuple, jobs.duplicated_award_rows(spark, data_dir).collect())) == awards and awards
    artists = extracted_artists(jobs.flatten_artists(spark, data_dir)).collect()
    assert Counter(map(tuple, jobs.duplicated_artist_rows(spark, data_dir).collect())) == repeated(map(tuple, artists))


def plain_date(text):
    if not re.fullmatch("[0-9]{4}(-[0-9]{2}){0,2}", text):
        return None
    try:
        return dt.date(*map(int, (text + "-01-01").split("-")[:3]))
    except ValueError:
        return None


def test_dates_with_problems_are_listed(spark):
    texts = ["1980", "1980-05", "1980-05-06", "1979-12-31", "1985-02-30", "0000", "0000-01-01", " 1985", "1985-13", "N/A", None, "1985-1-1", "1980-05-06x"]
    rows = [(f"{i}.{k}", b, e) for i, b in enumerate(texts) for k, e in enumerate(texts)] + [(None, "x", "x"), ("0.0", "1980", "1980")]
    flat = spark.createDataFrame([tuple({"artist_id": a, "begin_date": b, "end_date": e}.get(c, "-") for c in ARTIST_COLUMNS) for a, b, e in rows], ", ".join(f"{c} string" for c in ARTIST_COLUMNS))
    expected = set()
    for a, b, e in rows:
        for column, text in (("begin_date", b), ("end_date", e)):
            if a is None or text in (None, "N/A"):
                continue
            date, full = plain_date(text), len(text) == 10 and plain_date(text)
            begin = b and len(b) == 10 and plain_date(b)
            late = column == "end_date" and full and begin and full < begin
            if problem := "invalid" if not date else "partial" if not full else "before begin" if late else None:
                expected.add((a, column, text, problem, date))
    found = [tuple(r) for r in artist_date_problems(flat).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {r[3] for r in found} == {"partial", "invalid", "before begin"}
