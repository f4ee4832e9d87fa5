"""Rebuilding the serving tables from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.plans.incremental import RunReport, apply_batch
from adpulse.plans.store import RESET, ServingStore


def backfill(store: ServingStore, tracking: DataFrame) -> RunReport:
    """All rows (including those without a time) as one batch over an empty state.

    Prior state is discarded: the run is committed as a reset, so the serving
    tables and the event log start with its rows, and it commits the greatest
    ``ts`` as the checkpoint. A full copy of the serving tables is written with
    their declared types.
    """
    status = store.status()
    run_id = status.next_run_id
    last = apply_batch(store, tracking, run_id, kind=RESET)
    store.write_full_copy(run_id)
    return RunReport("committed", run_id, status.checkpoint, last)
