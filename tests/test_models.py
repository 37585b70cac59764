"""Least-squares fits, scoring, model storage and tree models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlens import presets
from stormlens.operators import regression
from stormlens.plans import queries

# A realistic planted model: intercept, temp, temp2, rain, snow, fog, humidity, humidity2.
PLANTED = [-5412.33, 126.165, -1.0809, -2083.03, -1395.83, -575.87, 137.89, -1.00875]


def planted_rows(spark, n=2000, noise=0.0, seed=7):
    rng = np.random.default_rng(seed)
    temp = rng.integers(-5, 101, n)
    hum = rng.integers(10, 101, n)
    flags = rng.integers(0, 2, (n, 3))
    x = np.column_stack([temp, temp ** 2, flags[:, 0], flags[:, 1], flags[:, 2], hum, hum ** 2]).astype(float)
    y = PLANTED[0] + x @ np.array(PLANTED[1:]) + rng.normal(0, noise, n)
    rows = [("a", int(t), int(r), int(s), int(f), int(h), float(v))
            for t, (r, s, f), h, v in zip(temp, flags, hum, y)]
    df = spark.createDataFrame(rows, "segment string, temp int, rain int, snow int, fog int, humidity int, freq double")
    return regression.with_squares(df), x, y


def test_recovers_planted_coefficients(spark):
    df, _, _ = planted_rows(spark)
    fit = regression.fit_least_squares(df, presets.LINEAR_FEATURES, "freq", ["segment"]).fit_of("a")
    assert fit.status == "ok"
    np.testing.assert_allclose(fit.estimates, PLANTED, rtol=1e-8, atol=1e-6)
    assert fit.r2 == pytest.approx(1.0)


def test_matches_numpy_least_squares_with_noise(spark):
    df, x, y = planted_rows(spark, noise=500.0)
    fit = regression.fit_least_squares(df.repartition(5), presets.LINEAR_FEATURES, "freq", ["segment"]).fit_of("a")
    design = np.column_stack([np.ones(len(y)), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    np.testing.assert_allclose(fit.estimates, expected, rtol=1e-7)
    resid = y - design @ expected
    assert fit.r2 == pytest.approx(1 - resid @ resid / ((y - y.mean()) ** 2).sum(), rel=1e-9)


def test_degenerate_groups(spark):
    df, _, _ = planted_rows(spark, n=50)
    constant = df.withColumn("segment", F.lit("b")).withColumn("snow", F.lit(0))
    tiny = df.limit(5).withColumn("segment", F.lit("c"))
    model = regression.fit_least_squares(df.unionByName(constant).unionByName(tiny), presets.LINEAR_FEATURES,
                                         "freq", ["segment"], groups=["a", "b", "c", "d"])
    assert [model.fit_of(g).status for g in "abcd"] == ["ok", "degenerate", "degenerate", "degenerate"]
    assert model.fit_of("b").estimates == [None] * 8


def test_fit_summary_and_residuals_agree(spark, sf001):
    summary = {r.segment: r for r in queries.segment_fit_summary(spark, sf001).collect()}
    res = queries.condition_residuals(spark, sf001)
    stats = {r.segment: r for r in res.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("residual").alias("rsum"),
        F.sum(F.col("residual") ** 2).alias("sse"), F.var_pop("freq").alias("v")).collect()}
    for seg, s in summary.items():
        if s.status != "ok":
            continue
        assert stats[seg].rows == s.rows
        assert abs(stats[seg].rsum) < 1e-6 * s.incidents
        assert 1 - stats[seg].sse / (stats[seg].v * s.rows) == pytest.approx(s.r2, abs=1e-9)


def test_inference_table(spark, sf001):
    rows = {r.term: r for r in queries.ols_inference_summary(spark, sf001).collect()}
    coef = {r.term: r.estimate for r in queries.segment_coefficients(spark, sf001).where("segment = 'overall'").collect()}
    assert set(rows) == set(coef)
    for term, r in rows.items():
        assert r.estimate == pytest.approx(coef[term])
        assert r.t_value == pytest.approx(r.estimate / r.std_error, rel=1e-6)
        assert 0 <= r.p_value <= 1
