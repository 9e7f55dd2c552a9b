"""Whitened vectors against the same steps in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from siteseries.llm import whitening

NAN = float("nan")


def vectors(n: int, width: int) -> np.ndarray:
    draw = np.random.default_rng(3)
    return (draw.standard_normal((n, width)) @ np.diag(2.0 ** -np.arange(width)) * 3).astype(np.float32)


def test_components_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 32)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    good = vectors(300, 6)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), "again"), (None, good[8].tolist(), "no id")]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (903, [NAN] * 6, ""), (904, [1.0, float("inf")] * 3, ""), (905, [1.0], "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string")
    got = whitening.whiten(frame, components=4).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)) + 1_000_000
    n, centre = len(x), x - x.mean(0)
    values, directions = np.linalg.eigh(centre.T @ centre / n)
    assert len(got) == 4 * n and set(got.n) == {n}
    assert got.identity_error.max() < 1e-9
    ids = np.array([-1 if r[0] is None else r[0] for r in rows])
    for component in range(1, 5):
        own = got[got.component == component]
        assert own.explained.to_numpy() == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        want = centre @ directions[:, -component] / np.sqrt(values[-component])
        found = own.assign(vec_id=own.vec_id.fillna(-1)).sort_values(["vec_id", "whitened"])
        same, turned = (sorted(zip(ids.tolist(), (sign * want).tolist(), strict=True)) for sign in (1, -1))
        assert any(np.allclose(found.whitened, [w for _, w in side], atol=1e-8) for side in (same, turned))
    whole = x.astype(int)
    want = {int(i): sum(int(d) ** 2 for d in n * v - whole.sum(0)) for i, v in zip(ids, whole, strict=True)}
    assert {int(i): int(d) for i, d in zip(got.vec_id.fillna(-1), got.deviation, strict=True)} == want


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e300, 2.0])], schema)).count() == 2
