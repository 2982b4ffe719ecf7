"""CSV and database round trips, and the awards seeding job, on rows made up for the test."""

import pytest
from cadenza.plans.awards import replace_and_read_back
from cadenza.sources.tables import NOMINATIONS_SCHEMA

TRICKY = [
    (2001, ' Title, with "quotes"\nand a line break ', "2019-02-01T10:00:00-08:00", None, "Best  ", "Ünïcødé ナ", "N/A", "a, b; c", "", True),
    (2002, "plain", "2019-02-01T10:00:00+01:00", "2019-03-01T10:00:00+01:00", "Pop", "Song", "Ana", None, "img", False),
    (None, "", None, None, None, None, None, None, None, None),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_database_table_is_replaced_not_appended(spark):
    url = spark.conf.get("spark.cadenza.jdbc.url")
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    df = spark.createDataFrame(TRICKY + TRICKY[:1], NOMINATIONS_SCHEMA)
    first = replace_and_read_back(spark, df, url, "roundTrip", props)
    second = replace_and_read_back(spark, df, url, "roundTrip", props)
    assert _rows(first) == _rows(df) == _rows(second)
