"""Merged counts of cells against a plain count, for ranges with few and with many cells in use."""

from __future__ import annotations

import numpy as np

from adpulse.llm.cell_counts import merged_counts


def test_counts_equal_a_plain_count_in_sparse_and_full_ranges(spark):
    full, sparse = np.arange(1 << 18), np.array([1 << 18, (1 << 19) - 1, (1 << 19) + 5])
    items = np.concatenate([full, full[::3], np.repeat(sparse, (1, 2, 700))])

    def cells(batch):
        yield items[batch.column(0).to_numpy()]

    rows = spark.range(len(items), numPartitions=5)
    expected = np.bincount(items, minlength=1 << 20)
    found = merged_counts(rows, cells, 20)
    assert np.array_equal(np.minimum(found, 255), np.minimum(expected, 255))
    assert 255 <= found[sparse[-1]] <= 700  # a task counts to 255 at most in a cell
    assert np.array_equal(merged_counts(rows, cells, 20, most=2), np.minimum(expected, 2))


def test_no_rows_count_as_zero(spark):
    assert not merged_counts(spark.range(0), lambda batch: iter(()), 19).any()


def test_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def places(batch):
        yield np.array([batch.column(0).offset])  # where the part lies in the batch that was sent

    found = merged_counts(spark.range(3500, numPartitions=1), places, 12)
    assert np.flatnonzero(found).tolist() == [0]
    assert spark.conf.get(setting) == before
