"""A worked example of cleaning and merging, with expected rows derived by hand.

All names, ids and awards below are made up for the test.
"""

import datetime as dt
from cadenza.sources.tables import NOMINATIONS_SCHEMA, TRACKS_SCHEMA

AUDIO = (200000, False, 0.5, 0.5, 1, -5.0, 1, 0.1, 0.1, 0.0, 0.1, 0.5, 120.0, 4)


def _track(row_no, track_id, artists, popularity, genre):
    return (row_no, track_id, artists, "Album", "Song", popularity, *AUDIO, genre)


def _tracks(spark):
    rows = [
        _track(0, "A1", "Ana", 30, "Pop"),
        _track(1, "A1", "Ana", 30, "Pop"),
        _track(2, "a1", "Other", 10, "Rock"),
        _track(3, "B2", "Bo ", 0, "Jazz"),
        _track(4, "C3", "Ana;Bo", 100, "Pop"),
        _track(5, "D4", None, 50, "Pop"),
        _track(6, "E5", "Cy", 101, "Pop"),
    ]
    return spark.createDataFrame(rows, TRACKS_SCHEMA)


def _awards(spark):
    def nom(year, nominee, artist, winner, updated="2020-01-01T00:00:00+00:00"):
        return (year, "Show", "2019-01-01T00:00:00+00:00", updated, "Best", nominee, artist, "X, producer", "img", winner)

    rows = [
        nom(2001, "Song X", "ANA", True), nom(2002, "Song Y", "Ana", False),
        nom(2003, "Ana", "Zed", True), nom(2004, "Ana", "Yan", True),
        nom(2005, "Bo", "Zed", True), nom(2006, "Song Z", "Bo", True, updated=None),
    ]
    return spark.createDataFrame(rows, NOMINATIONS_SCHEMA)


def _artists(spark):
    ts = dt.datetime(2025, 1, 6, 12, 0, 0)
    cols = "artist_id string, name string, sort_name string, type string, country string, begin_area string, begin_date string, end_date string, genres string, tags string, release_groups string, timestamp timestamp_ntz"
    rows = [
        ("id1", "Ana", "Ana", "Person", "CO", "Town", "1980", "N/A", "pop", "pop", "One", ts),
        ("id1", "Bo", "Bo", "Group", "US", "City", "1990", "N/A", "jazz", "jazz", "Two", ts),
    ]
    return spark.createDataFrame(rows, cols)


def test_null_keys_match_each_other(spark):
    left = spark.createDataFrame([(None, 1)], "artists string, v int")
    right = spark.createDataFrame([(None, "x"), (None, "y")], "artist string, w string")
    joined = left.join(right, left["artists"].eqNullSafe(right["artist"]), "left")
    assert joined.count() == 2
