"""The checkpointed refresh: new tracking rows are enriched, logged and folded
into the five serving tables, then the run is committed with its checkpoint.

Order of writes within a run ``n`` (all idempotent, see :mod:`adpulse.plans.store`):

1. the enriched batch to ``event_log/run_id=n``; everything after reads this
   written copy, so the summaries, the log and the checkpoint describe the same
   rows even if the source changes during the run;
2. the five batch summaries, in one scan and one shuffle (grouping sets). They
   are all that changes in the serving tables: keys that the batch doesn't hold
   are neither read nor written;
3. the run-log row with the batch's greatest ``ts`` as the new checkpoint.

A run that fails anywhere before step 3 is invisible; running it again gives
the same state as one clean run. Every few runs a full copy of the serving
tables follows the commit, so that readers have little to merge.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.checkpoint import Checkpoint, filter_after_checkpoint
from adpulse.operators.enrich import enrich_events
from adpulse.operators.summaries import N_EVENTS, summarize_sets
from adpulse.plans.store import REFRESH, ServingStore, now_micros
from adpulse.schemas import SUMMARY_SPECS

WriteHook = Callable[[str], None]


@dataclass(frozen=True)
class RunReport:
    """Outcome of one refresh."""

    status: str  # "committed", "empty" or "skipped"
    run_id: int | None
    checkpoint_before: Checkpoint
    checkpoint_after: int | None = None


def apply_batch(
    store: ServingStore,
    batch: DataFrame,
    run_id: int,
    *,
    stream_epoch: int | None = None,
    stream_source: str | None = None,
    on_write: WriteHook | None = None,
    kind: str = REFRESH,
    checkpoint: int | None = None,
) -> int | None:
    """Log, summarise and commit one batch as run ``run_id``; returns the checkpoint it commits.

    That is the batch's greatest ``ts``, or ``checkpoint`` where this is later,
    so a late file never moves the checkpoint back.

    The batch adds to the serving tables of the runs before it; with the kind
    ``RESET`` they start from empty.
    """
    notify = on_write or (lambda step: None)
    started = now_micros()
    store.write_event_log(run_id, enrich_events(batch))
    notify("event_log")
    logged = store.read_event_log_run(run_id)
    extra = {"max_ts_us": F.max(F.unix_micros("ts")), N_EVENTS: F.count("*")}
    store.write_deltas(run_id, summarize_sets(logged, SUMMARY_SPECS, extra=extra))
    deltas = store.read_deltas(run_id)
    notify("serving_tables")
    last = deltas.where(F.col("summary") == SUMMARY_SPECS[-1].name).agg(F.max("max_ts_us")).first()[0]
    last = max((x for x in (last, checkpoint) if x is not None), default=None)
    store.commit(run_id, started, last, stream_epoch=stream_epoch, stream_source=stream_source, kind=kind)
    notify("commit")
    store.copy_if_due(run_id)
    return last


def run_incremental(
    store: ServingStore,
    tracking: DataFrame,
    *,
    on_write: WriteHook | None = None,
    date_partition: str | None = None,
) -> RunReport:
    """One checkpointed refresh of ``store`` from the tracking table.

    Rows strictly newer than the committed checkpoint form the batch (every
    row when there is none). An empty batch writes nothing and leaves the
    checkpoint alone. ``on_write`` is called after each durable write with the
    step's name, which lets callers observe or interrupt a run. When the
    source is partitioned by UTC event date, naming that column in
    ``date_partition`` prunes the dates before the checkpoint.
    """
    status = store.status()
    batch = filter_after_checkpoint(tracking, status.checkpoint, date_partition)
    if date_partition and date_partition in batch.columns:
        batch = batch.drop(date_partition)
    if status.refreshed:  # rows without a time belonged to the first batch, also where it held nothing else
        batch = batch.where(F.col("ts").isNotNull())
    if batch.isEmpty():
        return RunReport("empty", None, status.checkpoint)
    run_id = status.next_run_id
    last = apply_batch(store, batch, run_id, on_write=on_write)
    return RunReport("committed", run_id, status.checkpoint, last)
