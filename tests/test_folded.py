"""A folded table keeps the newest version of every key, however its batches are folded."""

import random

import pytest

from cadenza.sources.folded import FoldedTable, newest

ROWS = "k string, at int, v string"


def test_reading_stays_bounded_and_equals_a_plain_dictionary(spark, tmp_path):
    rng = random.Random(5)
    table = FoldedTable(spark, str(tmp_path / "t"), newest("k", "at"), fold_every=4)
    assert table.read() is None
    latest, files = {}, []
    for batch in range(13):
        rows = [(rng.choice("abcdefgh"), rng.randrange(10_000), f"v{batch}.{k}") for k in range(5)] + [(None, batch, f"n{batch}")]
        table.write(spark.createDataFrame(rows, ROWS).coalesce(1), batch)
        for k, at, v in rows:
            if k not in latest or at >= latest[k][0]:
                latest[k] = (at, v)
        files.append(len(table._parts()))
        if batch % 4 == 3 or batch == 12:
            assert {r.k: (r.at, r.v) for r in table.read().collect()} == latest
    assert max(files) <= 4


def test_a_fold_that_stops_or_a_batch_that_runs_again_loses_nothing(spark, tmp_path, monkeypatch):
    table = FoldedTable(spark, str(tmp_path / "t"), newest("k", "at"), fold_every=2)
    make = lambda *rows: spark.createDataFrame(list(rows), ROWS)
    current = lambda: {r.k: r.v for r in table.read().collect()}
    table.write(make(("a", 1, "old"), ("b", 1, "b")), 0)
    with monkeypatch.context() as stopped:  # the writer ends before the second batch is folded
        stopped.setattr(FoldedTable, "begin_generation", lambda self, batch_id: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.write(make(("a", 2, "new")), 1)
    half = tmp_path / "t" / "000000000001" / "snapshot"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"half a file")  # a snapshot without its success mark
    assert table.generation() == "start" and current() == {"a": "new", "b": "b"}
    table.write(make(("a", 2, "new")), 1)  # the batch runs again and is folded
    assert table.generation() == "000000000001" and current() == {"a": "new", "b": "b"}
    table.write(make(("a", 2, "new")), 1)  # and once more, after its fold
    table.write(make(("b", 0, "late")), 2)
    assert current() == {"a": "new", "b": "b"}
