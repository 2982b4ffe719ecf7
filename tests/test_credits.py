"""Scorecards and near matches of credited names, against plain loops over the same clean rows."""

from collections import defaultdict

import pytest

from cadenza import jobs
from cadenza.functions.nulls import NULL_TOKENS
from cadenza.operators.near_text import one_edit_pairs
from cadenza.plans.credits import artist_scorecard, near_match_artists

AWARDS = "year long, nominee string, artist string, winner boolean"


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def name(text):
    text = None if text is None else text.lower().strip()
    return None if text in NULL_TOKENS else text


def credits_of(tracks):
    found = defaultdict(list)
    for t in tracks:
        for n in {name(part) for part in t.artists.split(";")} - {None}:
            found[n].append(t)
    return found


def plain_scorecard(tracks, awards, records):
    out = {}
    for n, own in credits_of(tracks).items():
        won = [a for a in awards if n in (name(a.artist), name(a.nominee))]
        known = [r for r in records if name(r.name) == n]
        years = [a.year for a in won]
        out[n] = (len(own), sum(t.popularity_category in ("high", "very high") for t in own), len(won), sum(a.winner for a in won),
                  min(years, default=None), max(years, default=None), len(known), sorted({r.country for r in known} - {None}))
    return out


def plain_near_matches(tracks, awards, records):
    sources = {"nominations.artist": {name(a.artist) for a in awards}, "nominations.nominee": {name(a.nominee) for a in awards}, "artists.name": {name(r.name) for r in records}}
    return sorted(
        (source, n, c, len(own)) for n, own in credits_of(tracks).items() for source, names in sources.items()
        if n not in names for c in names - {None} if one_letter_apart(n, c)
    )


@pytest.fixture(scope="module")
def tables(spark, data_root):
    made = lambda rows, kind: spark.createDataFrame(rows, kind)
    # made-up names: placeholders, repeated credits, one name as artist and nominee, accents and letters beyond 16 bits
    tracks = made([("Ana;ana ;Bo", "high"), (" ANA\t", "low"), ("nan;;n/a", "low"), ("beyla", "very high"), ("abcd;x", "low"), ("🎵a", "low"), ("aab", "low"), ("", "low")], "artists string, popularity_category string")
    awards = made([(2001, "Ana", "ANA ", True), (2003, "Bo", "Ana", False), (2001, "Ana", "ANA ", True), (1999, "None", "béyla", True), (1990, "abdc", "y", False), (1991, "🎶a", "aaab", False)], AWARDS)
    records = made([("ana", "co"), ("Ana", None), ("ana", "ar"), ("ana", "co"), ("bey", None), ("xy", "us"), ("a", "us")], "name string, country string")
    odd = f"{data_root}/odd"
    return {"made up": (tracks, awards, records), "odd": (jobs.clean_tracks(spark, odd), jobs.clean_awards(spark, odd), jobs.clean_artists(spark, odd))}


@pytest.mark.parametrize("kind", ["made up", "odd"])
def test_scorecard_and_near_matches_equal_plain_loops(tables, kind):
    rows = [t.collect() for t in tables[kind]]
    assert {r.artist: tuple(r)[1:] for r in artist_scorecard(*tables[kind]).collect()} == plain_scorecard(*rows)
    found = sorted(tuple(r) for r in near_match_artists(*tables[kind]).collect())
    assert found == plain_near_matches(*rows) and found


def test_pairs_at_one_edit_equal_a_search_of_all_pairs(spark):
    texts = ["", "a", "b", "ab", "ba", "aa", "aab", "aba", "abab", "baba", "é", "éa", "日本", "日本語", "日語", "x" * 3000, "x" * 2999 + "y", None]
    left = spark.createDataFrame([(t,) for t in texts], "l string")
    pairs = one_edit_pairs(left, left.toDF("r"), "l", "r")
    known = [t for t in texts if t is not None]
    assert sorted(map(tuple, pairs.collect())) == sorted((a, b) for a in known for b in known if one_letter_apart(a, b))
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in plan and "_edit" in plan.split("Join Inner")[1].split("\n")[0]  # an equi-join, never all with all
