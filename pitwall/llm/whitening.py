"""Whitening of embedding vectors by spectral divide and conquer.

The covariance of all vectors is split again and again: the polar factor of the
covariance, shifted by a value between its eigenvalues, has the eigenvalues 1
and -1, which gives the projectors onto two invariant subspaces.  Each holds a
smaller problem of the same kind, down to single components.  The polar factors
come from a dynamically weighted Halley iteration, which needs only QR
decompositions and products.  The components are sent to all tasks, which
project and scale the vectors.

Sums and covariances are gathered over all vectors, as one small matrix from
each task.  The components are as large as the square of the vectors' length,
whatever the number of vectors.

Odd input: vectors that are null, or hold null, NaN or infinite entries, take no
part, nor do vectors of another length than most; directions in which the
vectors do not vary have no component; equal rows get equal results; without
vectors the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.vectors import common_length, is_finite, matrix, quantised

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the weighted Halley iteration."""
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while abs(1 - low) > 4 * EPS:
        # Weights that raise the smallest singular value, which is at least ``low``, as far as possible.
        ratio = np.cbrt(4 * (1 - low * low) / low ** 4)
        root = math.sqrt(1 + ratio)
        p = root + math.sqrt(max(0.0, 8 - 4 * ratio + 8 * (2 - low * low) / (low * low * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([math.sqrt(r) * x, np.eye(size)]))
        x = q / r * x + (p - q / r) / math.sqrt(r) * basis[:size] @ basis[size:].T
        x, low = (x + x.T) / 2, min(1.0, low * (p + q * low * low) / (1 + r * low * low))
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces with the larger and the smaller eigenvalues; None if all are equal."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / math.sqrt(size)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    draw, best, least = np.random.default_rng(size), None, math.inf
    for k in range(2 * size):
        # The mean lies between the eigenvalues; other shifts near it are for when one of them is very close.
        shift = mean + spread / math.sqrt(size) * ((k * 0.618) % 1 - (0.5 if k else 0.0))
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        count = round(np.trace(upper))
        if not 0 < count < size:
            continue
        bases = []
        for projector, width in ((upper, count), (np.eye(size) - upper, size - count)):
            basis = draw.standard_normal((size, width))
            for _ in range(3):
                basis, _ = np.linalg.qr(projector @ basis)
            bases.append(basis)
        left = np.linalg.norm(bases[0].T @ a @ bases[1]) + np.linalg.norm(a) * np.linalg.norm(bases[0].T @ bases[1])
        if left < least:
            best, least = bases, left
        if left <= 16 * size * EPS * np.linalg.norm(a):
            break
    return best


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and the unit eigenvectors as columns."""
    halves = split_spectrum(a) if len(a) > 1 else None
    if halves is None:
        return np.diag(a).copy(), np.eye(len(a))
    found = []
    for basis in halves:
        inner = basis.T @ a @ basis
        values, vectors = eigenvectors((inner + inner.T) / 2)
        found.append((values, basis @ vectors))
    values, vectors = np.concatenate([f[0] for f in found]), np.hstack([f[1] for f in found])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def vector_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each of their dimensions."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = matrix(batch.column(0)).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "total": total, "n": np.full(len(total), len(batch))})

    found = (rows.select("vector").mapInArrow(sums, "at long, total long, n long")
             .groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect())
    return (found[0]["n"], [r["total"] for r in found]) if found else (0, [])


def covariance(rows: DataFrame, count: int, centre: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """The covariance of all vectors, or of their projections; each vector is centred first."""
    size = len(centre) if project is None else project.shape[1]
    first, second = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                moved = matrix(batch.column(0)) - centre
                moved = moved if project is None else moved @ project
                total += moved.T @ moved
        yield pa.RecordBatch.from_pydict({"i": first, "j": second, "total": total[first, second]})

    out = np.zeros((size, size))
    for row in rows.select("vector").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        out[row["i"], row["j"]] = out[row["j"], row["i"]] = row["total"] / count
    return out


def whiten(rows: DataFrame, most: int = 32) -> DataFrame:
    """A row for each vector and component, up to ``most`` components by falling eigenvalue.

    Takes ``vec_id`` and ``vector``, an array of longs.  ``deviation`` is the
    exact sum over the dimensions of (n * entry - sum)**2, null where a long
    cannot hold it.  ``whitened`` is the centred vector on the component, over
    the root of its eigenvalue, ``explained`` the eigenvalue's part of the whole
    variance.  ``identity_error`` is measured on all whitened vectors: how far
    their covariance is from the identity.
    """
    rows = rows.select("vec_id", "vector").where(F.size("vector") == common_length(rows))
    n, sums = vector_sums(rows)
    centre = np.array([s / n for s in sums])
    values, vectors = eigenvectors(covariance(rows, n, centre)) if n else (np.zeros(0), np.zeros((0, 0)))
    varied = int((values[:most] > len(values) * EPS * max(values, default=0.0)).sum())
    explained = values[:varied] / values.sum() if varied else values[:0]
    project = vectors[:, :varied] / np.sqrt(values[:varied])
    error = float(np.abs(covariance(rows, n, centre, project) - np.eye(varied)).max()) if varied else 0.0

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole) if varied else 0, 2048):
                batch = whole.slice(at, 2048)
                entries = matrix(batch.column("vector"))
                moved = n * entries - np.array(sums)
                fits = (moved.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
                deviation = pa.array((moved ** 2).sum(axis=1), mask=~fits)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(batch)), varied))),
                    "component": pa.array(np.tile(np.arange(1, varied + 1, dtype=np.int32), len(batch))),
                    "n": np.full(len(batch) * varied, n),
                    "deviation": deviation.take(pa.array(np.repeat(np.arange(len(batch)), varied))),
                    "whitened": ((entries - centre) @ project).ravel(),
                    "explained": np.tile(explained, len(batch)),
                    "identity_error": np.full(len(batch) * varied, error),
                })

    return rows.mapInArrow(components, "vec_id long, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings in steps of 1/64, whitened."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(is_finite(F.col("embedding")))
    return whiten(rows.select("vec_id", quantised(F.col("embedding"), 64, 1_000_000).alias("vector")))
