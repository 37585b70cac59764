"""Whiten embeddings: project them on the axes of their covariance, each scaled to variance one."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens.session import stored

STEPS = 64  # grid steps per unit
ORIGIN = 1_000_000
COMPONENTS = 16
FAN_IN = 32  # spectra that one task combines
LARGEST = float(1 << 50)
HALVINGS = 60
EPSILON = np.finfo(float).eps


def on_grid(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) with the entries of ``embeddings`` (vec_id, embedding) as whole grid steps.

    Sums and comparisons of such vectors are exact. Rows without a vector, with an empty one or
    with a null, non-finite or too large entry (2**50 and more) are left out.
    """
    entry = lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST)
    return (embeddings.where((F.size("embedding") > 0) & F.forall("embedding", entry))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN).alias("x")))


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a matrix after adding row * row'.

    The new eigenvalues are the roots of the secular equation 1 + sum(z**2 / (values - root)) = 0,
    one between each two old ones. Axes that the row does not touch, and all but one of each set
    of axes with equal eigenvalues, are set aside first (deflation).
    """
    z = vectors.T @ row
    total = z @ z
    near = 8 * EPSILON * max(values[-1], total)
    if total <= near:
        return values, vectors
    vectors = vectors.copy()
    for k in np.flatnonzero(np.diff(values) <= near):  # turn two equal axes so that one leaves the row
        length = np.hypot(z[k], z[k + 1])
        if length:
            c, s = z[k + 1] / length, z[k] / length
            vectors[:, [k, k + 1]] = vectors[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
            z[k], z[k + 1] = 0, length
    active = np.abs(z) * np.sqrt(total) > near
    poles, z = values[active], z[active]
    size = len(poles)

    # Roots as distances from the nearer pole, which keeps them exact where they almost touch it.
    widths = np.append(np.diff(poles), z @ z)
    squares = z ** 2
    middle = 1 + squares @ (1 / (poles[:, None] - poles - widths / 2))
    right = (middle < 0) & (np.arange(size) < size - 1)
    origins = np.where(right, np.append(poles[1:], 0), poles)
    away = poles[:, None] - origins
    low, high = np.where(right, -widths / 2, 0), np.where(right, 0, np.where(middle < 0, widths, widths / 2))
    for _ in range(HALVINGS):
        root = (low + high) / 2
        above = 1 + squares @ (1 / (away - root)) > 0
        low, high = np.where(above, low, root), np.where(above, root, high)
    gaps = away - high * ~right - low * right  # old minus new eigenvalues; never 0

    # The row for which these roots are exact makes the new axes orthogonal.
    others = poles[:, None] - poles
    np.fill_diagonal(others, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / others, axis=1)))
    turn = np.copysign(exact, z)[:, None] / gaps
    turn /= np.linalg.norm(turn, axis=0)
    vectors[:, active] = vectors[:, active] @ turn
    values = values.copy()
    values[active] = origins + np.where(right, low, high)
    order = np.argsort(values)
    return values[order], vectors[:, order]


def updated(spectrum: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A spectrum after adding row * row' for each of ``rows``.

    More rows than dimensions are first turned into as many rows as dimensions with the same sum.
    """
    for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
        spectrum = rank_one_update(*spectrum, row)
    return spectrum


@dataclass
class Whitening:
    """A fitted whitening: number and sums of the vectors, then of each axis (columns of ``axes``,
    scaled to variance one) its share of all variance. Axes without variance are zero."""
    n: int
    sums: np.ndarray
    axes: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float | None = None

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _start(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(size), np.eye(size)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and exact sums of ``vectors`` (x)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if len(batch):
                n, total = n + len(batch), total + _matrix(batch.column("x")).sum(axis=0)
        if n:
            yield pa.record_batch([np.arange(len(total)), total, np.full(len(total), n)], ["k", "total", "n"])

    rows = vectors.mapInArrow(add, "k long, total long, n long").groupBy("k").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found = sorted(rows.collect())
    return found[0].n, np.array([r.total for r in found])


def _axes(vectors: DataFrame, fit: Whitening) -> np.ndarray:
    """Eigenvectors of the scatter of ``vectors`` (x), from the spectra of their partitions."""
    size = len(fit.sums)
    schema = "part long, eigenvalues array<double>, eigenvectors array<double>"

    def row(part: int, spectrum: tuple[np.ndarray, np.ndarray]) -> dict:
        return {"part": [part], "eigenvalues": [spectrum[0]], "eigenvectors": [spectrum[1].ravel()]}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = _start(size), None
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py()
                spectrum = updated(spectrum, fit.centred(_matrix(batch.column("x"))))
        if part is not None:
            yield pa.RecordBatch.from_pydict(row(part, spectrum))

    def combine(group: pa.Table) -> pa.Table:
        spectra = [(np.array(r["eigenvalues"]), np.array(r["eigenvectors"]).reshape(size, size))
                   for r in group.sort_by("part").to_pylist()]
        rows = [np.sqrt(np.maximum(values, 0))[:, None] * axes.T for values, axes in spectra[1:]]
        spectrum = updated(spectra[0], np.concatenate(rows)) if rows else spectra[0]
        return pa.table(row(group.column("part")[0].as_py() // FAN_IN, spectrum))

    spectra = stored(vectors.select("x", F.spark_partition_id().alias("part")).mapInArrow(scan, schema), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(combine, schema), "spectra")
    return np.array(spectra.first().eigenvectors).reshape(size, size)


def _covariance(vectors: DataFrame, fit: Whitening, basis: np.ndarray) -> np.ndarray:
    """Covariance of ``vectors`` (x) after projection on the columns of ``basis``."""
    size = basis.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                projected = fit.centred(_matrix(batch.column("x"))) @ basis
                total += projected.T @ projected
        yield pa.record_batch([np.arange(size * size), total.ravel()], ["cell", "value"])

    cells = vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())]).reshape(size, size) / fit.n


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the first ``components`` axes to the distinct vectors of ``vectors`` (x, from ``on_grid``).

    Every partition follows its own eigenvectors, row by row; these are combined in groups. What
    rounding left is removed by a last pass, which solves the covariance within the axes found
    (Rayleigh-Ritz). Only vectors of the most frequent length take part, the longer of equally
    frequent ones. None without vectors.
    """
    distinct = stored(vectors.select("x").distinct(), "vectors")
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return None
    distinct = distinct.where(F.size("x") == common.size)
    fit = Whitening(*_sums(distinct))
    basis = np.linalg.qr(_axes(distinct, fit))[0]
    variances, turn = np.linalg.eigh(_covariance(distinct, fit, basis))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    total, varied = variances.sum(), variances > len(variances) * EPSILON * variances[0]
    variances, axes, varied = variances[:components], axes[:, :components], varied[:components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(varied))])  # the largest entry is positive
    fit.axes = np.where(varied, axes / np.sqrt(np.where(varied, variances, 1)), 0)
    fit.explained = np.where(varied, variances, 0) / (total if varied.any() else 1)
    if varied.any():
        error = _covariance(distinct, fit, fit.axes) - np.diag(varied)
        fit.identity_error = float(np.abs(error).max())
    return fit


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every row of ``vectors`` (vec_id, x, from ``on_grid``) on the first ``components`` axes.

    One row per vector and component: vec_id, component (from 1), n (distinct vectors fitted),
    deviation (n squared times the squared distance from the mean, null beyond the range of a
    long), whitened, explained (the axis's share of all variance) and identity_error (how far the
    covariance of the result is from the identity at the most). A component without variance has
    a null ``whitened``. Repeated rows each give rows but count once in the fit; vectors of another
    than the most frequent length are left out. An empty table gives an empty result.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fit = fitted(vectors, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = len(fit.explained)
        flat = ~fit.axes.any(axis=0)
        for batch in batches:
            if not len(batch):
                continue
            away = fit.deviations(_matrix(batch.column("x")))
            too_far = np.sum(away.astype(float) ** 2, axis=1) >= 2.0 ** 63
            rows, size = np.repeat(np.arange(len(batch)), shown), len(batch) * shown
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(rows)),
                np.tile(np.arange(1, shown + 1, dtype=np.int32), len(batch)), np.full(size, fit.n),
                pa.array(np.sum(away * away, axis=1)[rows], mask=too_far[rows]),
                pa.array((away / fit.n @ fit.axes).ravel(), mask=np.tile(flat, len(batch))),
                np.tile(fit.explained, len(batch)), pa.array([fit.identity_error] * size, pa.float64()),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.size("x") == len(fit.sums)).select("vec_id", "x").mapInArrow(project, schema)


def document_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the sixteen main axes of their distinct vectors."""
    return whitened(on_grid(spark.read.parquet(f"{folder}/embeddings.parquet")))
