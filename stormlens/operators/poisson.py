"""Poisson regression of event counts, fitted per group from grouped weighted moments."""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from stormlens.operators.regression import RANK_TOLERANCE, GroupFit, LeastSquares

ROUNDS = 50
CONVERGED = 1e-8


def fit_poisson(df: DataFrame, features, events: str, exposure: str, by=("segment",)) -> LeastSquares:
    """Maximum-likelihood log rate of ``events`` per unit of ``exposure``: 1 + ``features``.

    ``df`` may hold totals of equal feature rows: they have the likelihood of the single rows.
    Every round of reweighted least squares is one aggregation for all groups and sends a
    matrix of fixed size per group to the driver. The returned model's prediction is the *log*
    of the rate. Groups without a unique finite maximum are 'degenerate': when the features
    are collinear, or when a rate runs to zero so that the rounds never settle.
    """
    features, by = list(features), list(by)
    k = len(features)
    spread = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in features
                      for name, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    totals = df.groupBy(*by).agg(F.count("*").alias("rows"), F.sum(events).alias("events")).collect()
    model = LeastSquares(features, by)
    for t in totals:
        key = tuple(t[c] for c in by)
        model.fits[key] = GroupFit(key, t["rows"], float(t["events"] or 0), "degenerate", n_features=k)
    mean, sd, low, high = (np.array([spread[f"{name}_{c}"] or 0.0 for c in features]) for name in ("mean", "sd", "low", "high"))
    if not (sd > 0).all():
        return model
    reach = np.append(1, np.maximum(high - mean, mean - low) / sd)

    x = [F.lit(1.0), *[(F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(features, mean, sd)]]
    rows = df.select(*by, F.col(events).cast("double").alias("y"), F.col(exposure).cast("double").alias("t"),
                     *[c.alias(f"x{i}") for i, c in enumerate(x)])
    start = F.log((F.col("y") + 0.1) / F.col("t"))
    estimates, open_ = {}, {key for key, fit in model.fits.items() if fit.label_sum > 0}
    for _ in range(ROUNDS):
        if not open_:
            break
        for key, found in _weighted_fits(rows, by, k + 1, open_, estimates, start).items():
            if found is None:
                open_.discard(key)
                continue
            step = np.abs(found - estimates[key]) @ reach if key in estimates else np.inf
            estimates[key] = found
            if step < CONVERGED * max(1.0, np.abs(found) @ reach):
                slopes = found[1:] / sd
                fit = model.fits[key]
                fit.status, fit.intercept, fit.slopes = "ok", float(found[0] - slopes @ mean), [float(b) for b in slopes]
                open_.discard(key)
    return model


def _weighted_fits(rows: DataFrame, by: list, size: int, keys: set, estimates: dict, start) -> dict:
    """One round for the groups ``keys``: their new estimates, None where the fit is singular."""
    log_rate = F.lit(None).cast("double")
    for key in keys:
        mine = F.lit(True)
        for c, v in zip(by, key):
            mine = mine & F.col(c).eqNullSafe(F.lit(v))
        value = start if key not in estimates else sum(
            (F.lit(float(b)) * F.col(f"x{i}") for i, b in enumerate(estimates[key])), F.lit(0.0))
        log_rate = F.when(mine, value).otherwise(log_rate)
    scored = rows.withColumn("eta", log_rate).where("eta IS NOT NULL").withColumn("mu", F.exp("eta") * F.col("t"))
    moments = [F.sum(F.col(f"x{i}") * F.col(f"x{j}") * F.col("mu")).alias(f"h{i}_{j}") for i in range(size) for j in range(i, size)]
    targets = [F.sum(F.col(f"x{i}") * (F.col("mu") * F.col("eta") + F.col("y") - F.col("mu"))).alias(f"g{i}") for i in range(size)]
    found = {}
    for row in scored.groupBy(*by).agg(*moments, *targets).collect():
        h = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
        g = np.array([row[f"g{i}"] for i in range(size)])
        scale = np.sqrt(np.diag(h))
        usable = np.isfinite(h).all() and np.isfinite(g).all() and (scale > 0).all()
        if usable:
            unit = h / np.outer(scale, scale)
            usable = np.linalg.matrix_rank(unit, tol=RANK_TOLERANCE, hermitian=True) == size
        found[tuple(row[c] for c in by)] = np.linalg.solve(unit, g / scale) / scale if usable else None
    return found
