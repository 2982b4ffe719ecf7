import numpy as np
import pytest

from cadenza.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<float>, key string, index long, x int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "k", 1, 2) for i, v in rows], COLUMNS)


@pytest.mark.parametrize("copies", [0, 500])
def test_matches_numpy_and_ignores_copies(spark, copies):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, vectors[0].tolist())] * copies
    odd = [(9001, None), (9002, [None] + [1.0] * 5), (9003, [float("nan")] * 6), (9004, [float("inf")] * 6), (9005, []), (9006, [1.0])]
    found = whiten(table(spark, rows + odd).repartition(5)).collect()
    assert sorted(r.vec_id for r in found) == sorted(i for i, _ in rows)

    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    spread, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-spread)[:4]
    expected = (x - fit.mean(axis=0)) @ directions[:, order] / np.sqrt(spread[order])
    own = {r.vec_id: r for r in found}
    measured = np.array([own[i].whitened for i in range(len(x))])
    sign = np.sign((measured * expected).sum(axis=0))
    assert np.allclose(measured, expected * sign, atol=1e-9)
    assert [int(own[i].deviation) for i in range(len(x))] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(own[0].explained, spread[order] / spread.sum())
    assert {r.n for r in found} == {len(fit)} and max(r.identity_error for r in found) < 1e-9


def test_fewer_directions_than_asked_for(spark):
    line = whiten(table(spark, [(k, [float(k), 2.0 * k, 1.0]) for k in range(5)])).collect()
    assert {len(r.whitened) for r in line} == {1} and line[0].explained == pytest.approx([1.0])
    alike = whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in alike] == [(1, 0, [], [])] * 2
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [])).count() == 0
