"""Replaying history as successive checkpointed refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import timestamp_from_micros
from adpulse.plans.incremental import RunReport, run_incremental
from adpulse.plans.store import ServingStore


def replay(store: ServingStore, tracking: DataFrame, cuts: Sequence[int]) -> list[RunReport]:
    """Run one refresh per cut as if the table then held only rows up to it, then one over all rows.

    Rows without a time are present from the start, so the first run (which
    has no checkpoint) takes them; later runs only see rows past the previous
    run's checkpoint.
    """
    reports = []
    for cut in cuts:
        visible = tracking.where(F.col("ts").isNull() | (F.col("ts") <= timestamp_from_micros(cut)))
        reports.append(run_incremental(store, visible))
    reports.append(run_incremental(store, tracking))
    return reports
