"""Whitening of vectors: projections on the principal components, each with variance 1.

Workers sum the vectors, then the products of their centred entries; only these sums, as large as one
covariance matrix, reach the driver. Sums of whole numbers are exact (to 2**53), so reruns agree to the last bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import share_package, stored
from .spectral import eigenvectors
from .vectors import matrix, whole


@dataclass(frozen=True)
class Components:
    """What whitening needs: count and sums of the vectors, and eigenvalues and unit eigenvectors (columns) of their covariance."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers next to the mean."""
        return np.round(self.sums / max(self.rows, 1))

    def whiten(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """Projections on the first ``most`` components; not a number where the vectors don't vary."""
        rest = (self.sums - self.rows * self.centre) / max(self.rows, 1)
        varied = self.variances > len(self.sums) * np.finfo(float).eps * self.variances.max(initial=0)
        scale = np.sqrt(np.where(varied, self.variances, np.nan))[:most]
        return ((vectors - self.centre) - rest) @ self.directions[:, :most] / scale


def _summed(vectors: DataFrame, part, size: int) -> np.ndarray:
    """Sum over all rows of the ``size`` numbers that ``part`` gives for a batch of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0), np.float64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "total"])

    sums = vectors.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    out = np.zeros(size)
    for row in sums.collect():
        out[row["at"]] = row["total"]
    return out


def covariance(vectors: DataFrame, wide: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, sums and covariance (divided by the rows) of a column of vectors with ``wide`` entries each."""
    first = _summed(vectors, lambda x: np.r_[len(x), x.sum(axis=0)], 1 + wide)
    rows, sums = int(first[0]), first[1:]
    centre = np.round(sums / max(rows, 1))

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return (x.T @ x).ravel()

    around = _summed(vectors, products, wide * wide).reshape(wide, wide)
    rest = (sums - rows * centre) / max(rows, 1)  # less than 1: what rounding the mean leaves
    return rows, sums, around / max(rows, 1) - np.outer(rest, rest)


def usable(rows: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector has entries, none of them null, infinite or not a number."""
    return rows.where(whole(F.col(column)))


def fit(rows: DataFrame, column: str = "vector") -> Components:
    """Principal components of all usable vectors: none without such vectors. Shorter vectors end in zeros."""
    share_package(rows.sparkSession)
    vectors = usable(rows, column).select(column)
    wide = vectors.agg(F.max(F.size(column))).first()[0]
    if wide is None:
        return Components(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    count, sums, spread = covariance(vectors, wide)
    return Components(count, sums, *eigenvectors(spread))


def whiten(rows: DataFrame, components: Components, most: int, column: str = "vector", name: str = "whitened") -> DataFrame:
    """Usable rows with the column ``name``: their vectors' first ``most`` whitened coordinates, replacing a column of that name.

    A coordinate is not a number where the fitted vectors don't vary. Repeated rows stay.
    """
    share_package(rows.sparkSession)
    rows = usable(rows.drop(name), column)
    wide = len(components.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = matrix(batch.column(column), np.float64)
            full = np.zeros((len(given), wide))
            full[:, :given.shape[1]] = given
            out = components.whiten(full, most)
            arrays = pa.ListArray.from_arrays(np.arange(len(out) + 1) * out.shape[1], out.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, arrays], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, rows.withColumn(name, F.array(F.lit(0.0))).schema)


def identity_error(vectors: DataFrame, wide: int) -> float | None:
    """Largest absolute entry of the covariance of whitened vectors minus the identity, over coordinates that vary.

    None if there are no such coordinates.
    """
    _, _, spread = covariance(vectors, wide)
    error = np.abs(spread - np.eye(wide))
    return float(np.nanmax(error)) if np.isfinite(error).any() else None


def whitened_with_error(rows: DataFrame, components: Components, most: int, column: str = "vector") -> tuple[DataFrame, float | None]:
    """The whitened rows, computed once, and how far their covariance is from the identity."""
    out = stored(whiten(rows, components, most, column))
    return out, identity_error(out.select("whitened"), min(most, len(components.sums)))
