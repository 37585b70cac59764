"""Least-squares count models fitted per group from grouped second moments.

One grouped aggregate computes, for every segment at once, the means and the population
covariances of the features and the label (Spark's ``covar_pop`` merges partial moments
stably across partitions). The normal equations of each segment are then a fixed-size
k x k system: the driver receives k(k+3)/2 + 4 numbers per segment, whatever the number
of rows, and solves them after scaling to a correlation matrix. Predictions are column
expressions with the estimates as literals, so scoring stays inside whole-stage codegen.
"""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T


RANK_TOLERANCE = 1e-9


def with_squares(df: DataFrame, cols=("temp", "humidity")) -> DataFrame:
    """Add ``<col>2 = col * col`` for each column; no cross terms. A square beyond INT is null."""
    return df.withColumns({f"{c}2": (F.col(c).cast("long") * F.col(c)).try_cast("int") for c in cols})


@dataclass
class GroupFit:
    key: tuple
    rows: int
    label_sum: float
    status: str
    intercept: float = None
    slopes: list = None
    r2: float = None
    means: list = None
    cov: np.ndarray = None
    var_label: float = None
    n_features: int = 0

    @property
    def estimates(self) -> list:
        if self.status != "ok":
            return [None] * (1 + self.n_features)
        return [self.intercept, *self.slopes]


@dataclass
class LeastSquares:
    """Ordinary least squares with intercept, one independent fit per group."""
    features: list
    by: list
    fits: dict = field(default_factory=dict)

    @property
    def terms(self) -> list:
        return ["intercept", *self.features]

    def fit_of(self, *key) -> GroupFit:
        return self.fits.get(tuple(key))

    def prediction(self, default=None) -> Column:
        """Fitted value for each row's group; null for degenerate or unknown groups."""
        expr = None
        for key, fit in self.fits.items():
            if fit.status != "ok":
                continue
            value = F.lit(fit.intercept)
            for name, b in zip(self.features, fit.slopes):
                value = value + F.lit(b) * F.col(name).cast("double")
            cond = F.lit(True)
            for col, v in zip(self.by, key):
                cond = cond & (F.col(col) == F.lit(v))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr if expr is not None else F.lit(None).cast("double")

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*[T.StructField(c, T.StringType()) for c in self.by],
                               T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])
        rows = [(*key, term, est) for key, fit in self.fits.items()
                for term, est in zip(self.terms, fit.estimates)]
        return spark.createDataFrame(rows, schema)

    def summary_table(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*[T.StructField(c, T.StringType()) for c in self.by],
                               T.StructField("rows", T.LongType()), T.StructField("incidents", T.LongType()),
                               T.StructField("r2", T.DoubleType()), T.StructField("status", T.StringType())])
        rows = [(*key, f.rows, int(round(f.label_sum)), f.r2, f.status) for key, f in self.fits.items()]
        return spark.createDataFrame(rows, schema)

    @classmethod
    def from_coefficients(cls, rows, features, by) -> "LeastSquares":
        """Rebuild from stored (group..., term, estimate) rows."""
        model = cls(list(features), list(by))
        table = {}
        for r in rows:
            key = tuple(r[c] for c in by)
            table.setdefault(key, {})[r["term"]] = r["estimate"]
        for key, est in table.items():
            values = [est.get(t) for t in ["intercept", *features]]
            ok = all(v is not None for v in values)
            model.fits[key] = GroupFit(key, 0, 0.0, "ok" if ok else "degenerate",
                                       values[0] if ok else None, values[1:] if ok else None,
                                       n_features=len(features))
        return model


def _solve(row, k: int, n_params: int):
    n = row["n"]
    means = [row[f"m{i}"] for i in range(k)]
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    cxy = np.array([row[f"c{i}_y"] for i in range(k)])
    var_y = row["vy"]
    if n < n_params:
        return None
    scale = np.sqrt(np.diag(cov))
    if not np.all(np.isfinite(scale)) or np.any(scale <= 0):
        return None
    corr = cov / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=RANK_TOLERANCE) < k:
        return None
    slopes = np.linalg.solve(corr, cxy / scale) / scale
    intercept = row["my"] - float(slopes @ np.array(means))
    explained = float(slopes @ cxy)
    r2 = explained / var_y if var_y and var_y > 0 else None
    return intercept, [float(b) for b in slopes], r2, means, cov, var_y


def fit_least_squares(df: DataFrame, features, label="freq", by=("segment",), groups=None,
                      min_rows=None) -> LeastSquares:
    """Fit ``label ~ 1 + features`` for every group of ``by`` in one aggregation.

    A group whose design is rank-deficient or that has fewer rows than parameters
    (or ``min_rows``) is marked 'degenerate' with null estimates. ``groups`` lists
    groups that must appear even without rows.
    """
    features, by = list(features), list(by)
    k = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy"), F.sum(y).alias("sy")]
    aggs += [F.avg(x[i]).alias(f"m{i}") for i in range(k)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.covar_pop(x[i], y).alias(f"c{i}_y") for i in range(k)]
    stats = df.groupBy(*by).agg(*aggs).collect()  # one row per group: size fixed by k
    model = LeastSquares(features, by)
    need = max(k + 1, min_rows or 0)
    for row in stats:
        key = tuple(row[c] for c in by)
        solved = _solve(row, k, need)
        if solved is None:
            model.fits[key] = GroupFit(key, row["n"], row["sy"] or 0.0, "degenerate", n_features=k)
        else:
            b0, slopes, r2, means, cov, vy = solved
            model.fits[key] = GroupFit(key, row["n"], row["sy"], "ok", b0, slopes, r2, means, cov, vy, n_features=k)
    for key in groups or []:
        key = key if isinstance(key, tuple) else (key,)
        model.fits.setdefault(key, GroupFit(key, 0, 0.0, "degenerate", n_features=k))
    if groups:
        order = {(g if isinstance(g, tuple) else (g,)): i for i, g in enumerate(groups)}
        model.fits = dict(sorted(model.fits.items(), key=lambda kv: order.get(kv[0], len(order))))
    return model


def side_metrics(scored: DataFrame, by, label="freq", prediction="prediction") -> DataFrame:
    """Per group: rows, mean squared error and R^2 = 1 - SSE/SST around the group's mean."""
    err = F.col(label).cast("double") - F.col(prediction)
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
                 F.var_pop(F.col(label).cast("double")).alias("var"))
            .withColumn("r2", F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var")))
            .drop("var"))


def linear_inference(training: DataFrame, features, label="freq") -> dict:
    """Classical OLS inference from MLlib's normal-equation solver: standard errors, t and p
    values, in the order of ``features`` followed by the intercept. None when the solver
    could not produce them (a singular design)."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double").alias("label")))
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True).fit(assembled)
    s = model.summary
    try:
        s.coefficientStandardErrors
    except Exception:  # MLlib fell back to an iterative solver: no standard errors to report
        return None
    return {"coefficients": list(model.coefficients), "intercept": model.intercept,
            "std_errors": list(s.coefficientStandardErrors), "t_values": list(s.tValues),
            "p_values": list(s.pValues), "r2": s.r2, "r2adj": s.r2adj, "n": s.numInstances}


def finite_or_none(v):
    return None if v is None or (isinstance(v, float) and not math.isfinite(v)) else float(v)
