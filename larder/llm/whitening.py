"""Whiten embeddings: uncorrelated components of unit variance, by spectral divide and conquer.

Vectors are read as whole numbers, ``floor(1024 * c) + 100000``. Their sums and covariance
are added up in parts by Spark; only those, of a size set by the vectors' length, reach the
driver. There the polar factor of the covariance, shifted so that its eigenvalues have both
signs, tells the space of the large ones from that of the small ones. QDWH computes it with
QR decompositions alone. Each half is shifted and split again, until a space has one dimension.
The components that are asked for then go to all tasks, which whiten their own vectors.

A null vector is left out, as is one with a null, infinite or other than numeric entry, an
entry beyond ``LARGEST``, or another length than most have. Rows without an id are whitened
like others, and repeated rows count as often as they occur. Where vectors do not vary along
a component, ``whitened`` is null. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.storage import keep

COMPONENTS = 8
LARGEST = 2.0**30
_SCALE, _OFFSET = 1024, 100_000

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iterations."""
    x, least = a / np.linalg.norm(a), _EPS
    while True:
        # Weights that raise the smallest singular value, at least ``least``, the most.
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(len(a))]))
        before, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[: len(a)] @ q[len(a) :].T
        x = (x + x.T) / 2
        least = min(1.0, least * (u + v * square) / (1 + w * square))
        if np.linalg.norm(x - before) < np.cbrt(_EPS) and 1 - least < 10 * _EPS:
            return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces of the larger and of the smaller eigenvalues; none if all are equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= 4 * _EPS * size * np.linalg.norm(a):
        return None
    rng, best = np.random.default_rng(5), None
    # The mean lies between the eigenvalues; only one that equals it asks for another shift.
    for shift in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        upper = (polar_factor(a - (middle + shift * spread / np.sqrt(size)) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < size:
            continue
        start = rng.standard_normal((size, size))
        basis = np.hstack([upper @ start[:, :rank], start[:, rank:] - upper @ start[:, rank:]])
        basis, _ = np.linalg.qr(basis)
        above, below = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(above.T @ a @ below)
        if best is None or left < best[0]:
            best = left, above, below
        if left <= 8 * _EPS * size * np.linalg.norm(a):
            break
    return best and best[1:]


def principal_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    halves = _split(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a)[:wanted], np.eye(len(a))[:, :wanted]
    values, vectors = [], []
    for basis in halves:
        if wanted > sum(map(len, values)):
            part = basis.T @ a @ basis
            value, vector = principal_components((part + part.T) / 2, wanted - sum(map(len, values)))
            values.append(value)
            vectors.append(basis @ vector)
    return np.concatenate(values), np.hstack(vectors)


@dataclass
class Whitening:
    """What whitens a vector: the fit list's size and sums, and its components by falling variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def _whole_numbers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors of a length, one a row, as whole numbers, and which of the given ones they are."""
    fitting = pc.equal(pc.list_value_length(vectors), length).fill_null(False)
    flat = pc.list_flatten(vectors.filter(fitting)).cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, length)
    good = (np.abs(values) <= LARGEST).all(axis=1)  # false for what is not a number, too
    return np.floor(values[good] * _SCALE).astype(np.int64) + _OFFSET, np.flatnonzero(fitting)[good]


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the usable vectors of the most common length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            for length in pc.unique(pc.list_value_length(column)).drop_null().to_pylist():
                if length:
                    x, _ = _whole_numbers(column, length)
                    totals = pa.array(np.append(x.sum(axis=0), len(x)))
                    lengths, places = pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1))
                    yield pa.RecordBatch.from_arrays([lengths, places, totals], ["length", "place", "total"])

    totals = vectors.mapInArrow(run, "length long, place long, total long")
    totals = keep(totals.groupBy("length", "place").agg(F.sum("total").alias("total")))
    most = totals.where("place = length and total > 0").orderBy(F.desc("total"), F.desc("length")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    found = totals.where(F.col("length") == most["length"]).orderBy("place").collect()
    return most["total"], np.array([row["total"] for row in found[:-1]])


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", wanted: int = COMPONENTS) -> Whitening | None:
    """Learn from all usable vectors; none if there are none."""
    vectors = vectors.select(F.col(vector_column).alias("vector"))
    n, sums = _sums(vectors)
    if not n:
        return None
    length, centre = len(sums), np.rint(sums / n).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            x = (_whole_numbers(batch.column("vector"), length)[0] - centre).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length**2)), pa.array(total.ravel())], ["place", "total"])

    products = vectors.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    scatter = np.zeros(length**2)
    for place, total in products.toLocalIterator():
        scatter[place] = total
    rest = (sums - n * centre) / n
    covariance = scatter.reshape(length, length) / n - np.outer(rest, rest)
    variances, components = principal_components(covariance, wanted)
    varied = variances > length * _EPS * np.trace(covariance)
    scaled = components[:, varied] / np.sqrt(variances[varied])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(int(varied.sum()))).max(initial=0)
    explained = variances / (np.trace(covariance) or 1)
    return Whitening(n, sums, np.where(varied, variances, np.nan), components, explained, float(error))


def whiten(
    vectors: DataFrame, fit: Whitening | None, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per usable vector and component: ``whitened``, and what the component and the fit explain.

    ``deviation`` is the vector's squared distance from the mean times the square of ``n``,
    exact, or null where it exceeds a long.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        many = len(known.variances)
        for batch in batches:
            x, rows = _whole_numbers(batch.column("vector"), len(known.sums))
            far = known.n * x - known.sums
            beyond = (far.astype(float) ** 2).sum(axis=1) >= 2.0**63
            white = (x - known.sums / known.n) @ (known.components / np.sqrt(known.variances))
            columns = [
                batch.column("id").take(pa.array(np.repeat(rows, many))),
                pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * many, known.n)),
                pa.array(np.repeat((far * far).sum(axis=1), many), mask=np.repeat(beyond, many)),
                pa.array(white.ravel(), from_pandas=True),
                pa.array(np.tile(known.explained, len(x))),
                pa.array(np.full(len(x) * many, known.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return chosen.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, fitted on all of them."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whiten(vectors, fit_whitening(vectors))
