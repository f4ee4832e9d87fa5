"""The checkpoint: the high-water mark of event time a refresh has committed.

A refresh processes tracking rows strictly newer than the last committed
checkpoint; rows at or before it (late or tied arrivals) and rows without a
time are never processed once a checkpoint exists. The checkpoint is carried as
epoch microseconds so it never passes through a local time zone, and it is
applied as a literal so that Parquet row groups and partitions below it are
skipped at the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.events import epoch_micros, timestamp_from_micros

COMMITTED = "committed"


@dataclass(frozen=True)
class Checkpoint:
    """The last committed checkpoint (``None`` fields when nothing was committed)."""

    ts_micros: int | None
    run_id: int | None

    @property
    def exists(self) -> bool:
        return self.ts_micros is not None

    def literal(self) -> Column:
        return timestamp_from_micros(self.ts_micros)


def micros_of(value: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime, or of a naive one read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def committed_checkpoint_frame(run_log: DataFrame) -> DataFrame:
    """One row: ``checkpoint`` and ``run_id`` of the greatest committed run with a saved time."""
    committed = run_log.where((F.col("status") == COMMITTED) & F.col("last_ts").isNotNull())
    return committed.agg(
        F.max_by(F.col("last_ts"), F.col("run_id")).alias("checkpoint"),
        F.max("run_id").alias("run_id"),
    )


def read_checkpoint(run_log: DataFrame) -> Checkpoint:
    """The committed checkpoint as a driver-side scalar (one aggregated row of the run log)."""
    row = committed_checkpoint_frame(run_log).select(
        epoch_micros("checkpoint").alias("us"), F.col("run_id")
    ).first()
    if row is None or row["us"] is None:
        return Checkpoint(None, None)
    return Checkpoint(int(row["us"]), int(row["run_id"]))


def filter_after_checkpoint(
    tracking: DataFrame, checkpoint: Checkpoint | None, date_partition: str | None = None
) -> DataFrame:
    """Rows with ``ts`` strictly after the checkpoint; every row when there is none.

    When the source is partitioned by the UTC date of ``ts`` in column
    ``date_partition``, the matching date bound is added too, so whole date
    folders before the checkpoint are never listed or opened.
    """
    if checkpoint is None or not checkpoint.exists:
        return tracking
    after = F.col("ts") > checkpoint.literal()
    if date_partition:
        day = F.date_from_unix_date(F.lit(checkpoint.ts_micros // 86_400_000_000).cast("int"))
        after = after & (F.col(date_partition) >= day)
    return tracking.where(after)


def rows_not_after_checkpoint(tracking: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Rows a checkpointed refresh will never process: null ``ts`` or ``ts <= checkpoint``."""
    if not checkpoint.exists:
        return tracking.where(F.col("ts").isNull())
    return tracking.where(F.col("ts").isNull() | (F.col("ts") <= checkpoint.literal()))


def rows_counted_by(tracking: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Rows that refreshes up to the checkpoint have counted: those not after it, and none without a checkpoint."""
    return rows_not_after_checkpoint(tracking, checkpoint) if checkpoint.exists else tracking.where(F.lit(False))


def batch_number(cuts: Sequence[int], ts: str | Column = "ts") -> Column:
    """1-based batch of each row for ascending cut points (epoch microseconds).

    A row at a cut joins the earlier batch and a row without a time joins the
    first batch, as if it had been there before the first run.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    expr = F.lit(len(cuts) + 1)
    for i in reversed(range(len(cuts))):
        expr = F.when(t <= timestamp_from_micros(cuts[i]), F.lit(i + 1)).otherwise(expr)
    return F.when(t.isNull(), F.lit(1)).otherwise(expr).cast("int")
