"""The figures that model queries report, against plain NumPy computations."""

import math

import numpy as np
import pytest

from stormlens import presets
from stormlens.plans import queries
from stormlens.plans.tables import FeedTables


def design(rows, features):
    return np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])


def tail_probability(t, freedom, steps=200_001):
    """Two-sided p value of Student's t, by Simpson's rule over the density from 0 to |t|."""
    x = np.linspace(0, abs(t), steps)
    scale = math.exp(math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2)) / math.sqrt(freedom * math.pi)
    y = scale * (1 + x ** 2 / freedom) ** (-(freedom + 1) / 2)
    return 1 - 2 * (x[1] - x[0]) / 3 * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum())


def test_inference_equals_numpy(spark, sf0001):
    rows = FeedTables(spark, sf0001).training.where("segment = 'overall'").toPandas()
    x, y = design(rows, presets.LINEAR_FEATURES), rows["freq"].to_numpy(float)
    n, p = x.shape
    estimate = np.linalg.lstsq(x, y, rcond=None)[0]
    error = ((y - x @ estimate) ** 2).sum()
    std_error = np.sqrt(error / (n - p) * np.diag(np.linalg.inv(x.T @ x)))
    r2 = 1 - error / ((y - y.mean()) ** 2).sum()
    found = {r.term: r for r in queries.ols_inference_summary(spark, sf0001).collect()}
    for term, b, se in zip(["intercept", *presets.LINEAR_FEATURES], estimate, std_error):
        r = found[term]
        assert r.estimate == pytest.approx(b, rel=1e-6) and r.std_error == pytest.approx(se, rel=1e-5)
        assert r.t_value == pytest.approx(b / se, rel=1e-5) and r.p_value == pytest.approx(tail_probability(b / se, n - p), abs=1e-7)
        assert r.r2 == pytest.approx(r2) and r.adj_r2 == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p))
        assert r.f_stat == pytest.approx((r2 / (p - 1)) / ((1 - r2) / (n - p)))


def side_figures(rows, prediction):
    """{side: (rows, mse, r2)} from the definitions."""
    out = {}
    for side in ("train", "test"):
        mine = (rows["side"] == side).to_numpy()
        y = rows["freq"].to_numpy(float)[mine]
        mse = ((y - prediction[mine]) ** 2).mean()
        out[side] = (mine.sum(), pytest.approx(mse, rel=1e-6), pytest.approx(1 - mse / y.var(), abs=1e-6))
    return out


def fitted(rows, features):
    x, y, train = design(rows, features), rows["freq"].to_numpy(float), (rows["side"] == "train").to_numpy()
    return x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
