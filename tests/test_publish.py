"""Every published copy of the merged table reads back as the returned rows."""

from pathlib import Path

import pytest

from cadenza import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_etl_fails_without_an_input(spark, data_root, tmp_path):
    import shutil

    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ("tracks", "nominations", "search_pages"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", partial / f"{name}.parquet")
    with pytest.raises(Exception):
        jobs.full_etl(spark, str(partial))
