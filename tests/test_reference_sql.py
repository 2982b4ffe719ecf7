"""Every query with reference SQL returns exactly what DuckDB computes over the same tables."""

import pytest

from cadenza import jobs
from tests.compare import SQL_DIR, duckdb_rows, normalized, reference_sql, spark_rows

# SQL files that describe the merged rows before pruning; the merge queries are compared
# with them on the columns the pruning keeps.
UNPRUNED = {"merged_unpruned", "published_unpruned"}
QUERY_NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in UNPRUNED)
ODD_SUBSET = [
    "tracks_null_tokens", "clean_tracks", "track_popularity", "duplicated_track_rows",
    "repeated_track_ids", "clean_awards", "null_award_rows", "listed_artists", "artist_window",
    "flatten_artists", "clean_artists", "skipped_responses", "parsed_detail_responses",
    "join_key_fanout", "merge_prune_report", "describe_artist_times", "top_ten_values",
    "track_quartiles", "track_correlations", "duplicate_counts", "column_info",
]


def _check(spark, data_dir, name):
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, data_dir))
    d_cols, d_rows = duckdb_rows(data_dir, reference_sql(name))
    assert s_cols == d_cols
    assert normalized(s_rows, 8) == normalized(d_rows, 8)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)
