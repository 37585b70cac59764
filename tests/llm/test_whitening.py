"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlens.llm.whitening import on_grid, rank_one_update, whitened

ROWS = "vec_id long, embedding array<float>, component string"


def plain(vectors, components=16):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    return n, deviation, ((n * x - sums) / n @ axes / np.sqrt(np.maximum(variances, 1e-300)))[:, :components], variances / variances.sum()


@pytest.mark.parametrize("rank", [1, 3, 12])
def test_rank_one_updates_keep_the_spectrum(rank):
    draw = np.random.default_rng(rank)
    rows = np.round(draw.normal(size=(40, rank)) @ draw.normal(size=(rank, 12)), 1)
    rows = np.concatenate([rows, rows[:3], np.eye(12)[:2], np.zeros((1, 12))])
    values, vectors = np.zeros(12), np.eye(12)
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    total = rows.T @ rows
    assert np.allclose(values, np.linalg.eigvalsh(total), atol=1e-10 * np.trace(total))
    assert np.allclose(vectors @ np.diag(values) @ vectors.T, total, atol=1e-9 * np.trace(total))
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)


def test_whitening_equals_plain_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(900, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    vectors += vectors[:300] + [vectors[0]] * 200  # copies count once
    odd = [(5000, None, None), (5001, [], None), (5002, [1.0, None] * 10, None), (5003, [float("nan")] * 20, None),
           (5004, [float("inf")] * 20, None), (5005, [1.0] * 3, None)]
    docs = spark.createDataFrame([(k, v, "clash") for k, v in enumerate(vectors)] + odd, ROWS).repartition(40)
    found = whitened(on_grid(docs)).orderBy("vec_id", "component").toPandas()
    n, deviation, values, explained = plain(vectors)
    assert len(found) == 16 * len(vectors) and set(found.n) == {n} and found.identity_error.nunique() == 1
    assert found.identity_error[0] < 1e-9
    assert found.deviation.to_numpy().reshape(-1, 16)[:, 0].tolist() == deviation.tolist()
    got = found.whitened.to_numpy().reshape(-1, 16)
    assert np.allclose(got * np.sign(got[0]), values * np.sign(values[0]), atol=1e-8)
    assert np.allclose(found.explained[:16], explained[:16], rtol=1e-10)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0], None), (2, [0.5, 2.0], None), (None, [0.5, 2.0], None)], ROWS)
    rows = whitened(on_grid(same)).collect()
    assert len(rows) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {(1, 0, None, 0.0, None)}
    assert whitened(on_grid(same.limit(0))).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k], None) for k in range(5)], ROWS)
    found = whitened(on_grid(line)).where(F.col("whitened").isNotNull())
    assert {r.component for r in found.collect()} == {1}
