"""Whitens embeddings: principal components with unit variance and no correlation.

Each entry is first put on an integer grid, so sums over the table are exact and equal in every run. Two
passes form the sums and the centred covariance on the executors. Only one matrix of the embedding's own
size reaches the driver, where its components are found, and the few that are wanted go out to all workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from adpulse.llm.spectral import leading_eigenvectors

#: An entry c becomes floor(GRID * c) + SHIFT.
GRID, SHIFT = 1024, 100_000

#: Entries handled at once.
SLICE = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of a table of n vectors: their sums by dimension and the leading components.

    `components` has one column for each, over `eigenvalues`; `trace` is the variance of all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean, without the rounding of a long sum's quotient."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return (x - whole) - rest / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of grid vectors."""
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)


def _vectors(column: pa.Array, size: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid values of the usable vectors, by length, or of those of one length only."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.cast(column.flatten(), pa.float64())
    values = values.to_numpy(zero_copy_only=False)  # null entries become NaN
    starts = np.cumsum(lengths) - lengths
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    usable = (lengths > 0) & (bad[starts + lengths] == bad[starts])
    for length in np.unique(lengths[usable]) if size is None else [size]:
        rows = np.flatnonzero(usable & (lengths == length))
        step = max(1, SLICE // int(length))
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            yield part, np.floor(GRID * values[starts[part][:, None] + np.arange(length)]) + SHIFT


def _summed(rows: DataFrame, sums: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Adds up the numbered arrays that `sums` gives for each batch, first by task and then by number on the executors."""
    schema = "number long, total array<double>"

    def batch_of(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))], ["number", "total"])

    def add(totals: dict[int, np.ndarray], number: int, more: np.ndarray) -> None:
        totals[number] = totals[number] + more if number in totals else more

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, more in sums(batch):
                add(totals, number, more)
        yield batch_of(totals)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, more in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                add(totals, number, more.values.to_numpy())
        yield batch_of(totals)

    merged = rows.mapInArrow(count, schema).repartition("number").mapInArrow(merge, schema)
    return {row.number: np.array(row.total) for row in merged.toLocalIterator()}


def fit(embeddings: DataFrame, count: int = 8, vector: str = "embedding") -> Whitening | None:
    """The whitening of all usable vectors of a table, with up to `count` components; None if there are none.

    Vectors that are null, empty or hold a null or non-finite entry are not usable. Of several lengths, the
    one with the most vectors counts (the longer one in a tie). Repeated rows count each. Directions in
    which the vectors don't vary give no component.
    """
    rows = embeddings.select(vector)

    def first_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for found, x in _vectors(batch.column(0)):
            yield x.shape[1], np.concatenate([[len(found)], x.sum(0)])

    by_length = _summed(rows, first_moments)
    if not by_length:
        return None
    size = max(by_length, key=lambda length: (by_length[length][0], length))
    n, sums = int(by_length[size][0]), by_length[size][1:]
    middle = np.round(sums / n)

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in _vectors(batch.column(0), size):
            x = x - middle
            yield from enumerate(x.T @ x)

    totals = _summed(rows, products)
    rest = (sums - n * middle) / n  # what centring by a whole number has left
    covariance = np.array([totals[i] for i in range(size)]) / n - np.outer(rest, rest)
    values, components = leading_eigenvectors(covariance, min(count, size))
    varies = values > np.trace(covariance) * size * np.finfo(np.float64).eps
    return Whitening(n, sums, components[:, varies], values[varies], float(np.trace(covariance)))


def identity_error(embeddings: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry; 0 without components."""
    shared = embeddings.sparkSession.sparkContext.broadcast(model)

    def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for _, x in _vectors(batch.column(0), len(shared.value.sums)):
            x = shared.value.project(x)
            yield from enumerate(np.vstack([x.T @ x, x.sum(0)]))

    count = len(model.eigenvalues)
    if not count:
        return 0.0
    totals = _summed(embeddings.select(vector), products)
    mean = totals.pop(count) / model.n
    covariance = np.array([totals[i] for i in range(count)]) / model.n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(embeddings: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns vec_id, whitened (an array of the components) and deviation, for each usable vector of the model's length.

    deviation is the sum over dimensions of (n * x - S)**2, with the grid value x and the sum S over the n
    vectors of the fit: exact, and null where it doesn't fit into 64 bits. A null id comes through.
    """
    shared = embeddings.sparkSession.sparkContext.broadcast(model)
    rows = embeddings.select(F.col(vec_id), F.col(vector).alias("_vector"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches if model else ():
            for found, x in _vectors(batch.column(1), len(model.sums)):
                # 64-bit sums that run over come back into range if the result is in it.
                apart = model.n * x.astype(np.int64) - model.sums.astype(np.int64)
                too_large = np.square(model.n * model.centred(x)).sum(1) > 2.0**62
                deviation = pa.array(np.square(apart).sum(1), mask=too_large)
                ids = batch.column(0).take(pa.array(found))
                yield pa.RecordBatch.from_arrays([ids, pa.array(list(model.project(x)), pa.list_(pa.float64())), deviation], [vec_id, "whitened", "deviation"])

    schema = rows.select(vec_id).schema.add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    return rows.mapInArrow(project, schema)
