"""Whitening vectors along their principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType

from demandcast.llm.quantized import quantized
from demandcast.llm.spectral import EPS, eigenvectors
from demandcast.llm.storage import stored
from demandcast.llm.tree_sums import tree_sum


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _covariance(fit: DataFrame, mean: np.ndarray, count: int, onto: np.ndarray) -> np.ndarray:
    """The covariance of the centred rows after projection ``onto`` some columns."""
    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = (_matrix(batch.column("x")) - mean) @ onto
                total = rows.T @ rows + (0 if total is None else total)
        return total

    return tree_sum(fit, products) / count


def _sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    """The number of rows and, behind it, the sum of each component."""
    parts = [np.append(batch.num_rows, _matrix(batch.column("x")).sum(axis=0)) for batch in batches if batch.num_rows]
    return np.sum(parts, axis=0) if parts else None


def _decomposed(fit: DataFrame, covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors, found in a task, as they take time and threads."""
    size = len(covariance)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("covariance"):
                values, vectors = eigenvectors(np.frombuffer(data.as_py()).reshape(size, size))
                yield pa.RecordBatch.from_arrays([pa.array([np.vstack([values, vectors]).tobytes()], pa.binary())], ["found"])

    one = fit.sparkSession.createDataFrame([(covariance.tobytes(),)], "covariance binary").coalesce(1)
    found = np.frombuffer(one.mapInArrow(decompose, "found binary").first()[0]).reshape(size + 1, size)
    return found[0], found[1:]


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Components are turned into whole numbers first (:func:`demandcast.llm.quantized.quantized`, which
    also tells what vectors are left out).  Mean and covariance are those of the distinct ones, so
    copies don't weigh more.  Only sums of the vectors' own size leave the tasks; the covariance is
    split into eigenvectors by polar decompositions.

    Returns a row per vector and component, the one with the largest eigenvalue first:
    the id, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (sum over dimensions
    of ``(n * x - sum)**2``, exact; null if it exceeds a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the whitened vectors' covariance is from the
    identity at most).  Components without variance are left out, so equal
    vectors and an empty table give no rows.  Rows may share an id or have none.
    """
    rows = quantized(vectors, scale, id_col, vector_col)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    schema = rows.select("id").schema.add("component", IntegerType()).add("n", LongType()).add("deviation", LongType())
    for name in ("whitened", "explained", "identity_error"):
        schema = schema.add(name, DoubleType())
    sums = tree_sum(fit, _sums)
    if sums is None:
        return fit.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    count, sums = int(sums[0]), sums[1:]
    mean = sums / count
    covariance = _covariance(fit, mean, count, np.eye(len(mean)))
    values, found = _decomposed(fit, covariance)
    kept = np.flatnonzero(values[:components] > len(values) * EPS * max(values[0], 0))
    onto, share = found[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance)
    error = float(np.abs(_covariance(fit, mean, count, onto) - np.eye(len(kept))).max()) if len(kept) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(kept):
                continue
            x = _matrix(batch.column("x"))
            row, component = np.divmod(np.arange(len(x) * len(kept)), len(kept))
            away = x.astype(object) * count - sums if np.abs(x).max() * 2.0 * count * len(mean) ** 0.5 > 2 ** 31 else x * count - sums
            deviation = [d if d < 2 ** 63 else None for d in (away * away).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(component + 1, pa.int32()), pa.array(np.full(len(row), count)),
                 pa.array(deviation, pa.int64()).take(pa.array(row)), pa.array(((x - mean) @ onto).ravel()), pa.array(share[component]),
                 pa.array(np.full(len(row), error))], schema.names)

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)
