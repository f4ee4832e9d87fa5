"""Counts of hashed items in a fixed number of cells: partition sketches merged into one.

A cell counts every item that hashes into it, so it never understates how often one of them occurs. The
merged sketch has a fixed size, whatever the corpus; a larger corpus only makes it less selective.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.textbytes import in_parts
from adpulse.session import small_batches

_SHARD_BITS = 18


def _packed(block: np.ndarray) -> tuple[bytes | None, bytes]:
    """A range's counts, compressed; where few cells are in use, only these and the steps between them."""
    used = np.flatnonzero(block)
    if len(used) * 16 > len(block):
        return None, zlib.compress(block.tobytes(), 1)
    return zlib.compress(np.diff(used, prepend=0).astype(np.uint32).tobytes(), 1), zlib.compress(block[used].tobytes(), 1)


def merged_counts(rows: DataFrame, cells: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, most: int = 2**16 - 1) -> np.ndarray:
    """How many items fall into each of 2**bits cells, up to `most`.

    `cells` gives the cells of a batch's items. Every task adds up its own and sends one compressed block
    for each range of cells; ranges are merged on the executors. A task counts to 255 at most in a cell.
    """
    size, width = 1 << bits, 1 << min(bits, _SHARD_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}  # only the ranges that hold an item
        for batch in in_parts(batches):
            for found in cells(batch):
                at, n = np.unique(found, return_counts=True)
                edges = np.flatnonzero(np.diff(at // width, prepend=-1, append=size))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    block = own.setdefault(int(at[a]) // width, np.zeros(width, np.uint8))
                    place = at[a:b] % width
                    block[place] = np.minimum(block[place] + n[a:b], 255)
        packed = [_packed(block) for block in own.values()]
        steps, counts = (pa.array([x[k] for x in packed], pa.binary()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), steps, counts], ["shard", "steps", "counts"])

    cell_type = np.uint16 if most > 255 else np.uint8

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted by range, so one range is held at a time.
        blocks = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for shard, own in groupby(blocks, key=lambda row: row[0]):
            total = np.zeros(width, cell_type)
            for _, steps, counts in own:
                used = slice(None) if steps is None else np.cumsum(np.frombuffer(zlib.decompress(steps), np.uint32), dtype=np.int64)
                total[used] = np.minimum(total[used].astype(np.uint32) + np.frombuffer(zlib.decompress(counts), np.uint8), most)
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())], ["shard", "counts"])

    # One row for each range, however many documents there are, so all of them are fetched at once.
    own = rows.mapInArrow(count, "shard long, steps binary, counts binary")
    with small_batches(rows.sparkSession):
        ranges = own.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, "shard long, counts binary").collect()
    merged = np.zeros(size, cell_type)
    for row in ranges:
        merged[row.shard * width : (row.shard + 1) * width] = np.frombuffer(zlib.decompress(row.counts), cell_type)
    return merged
