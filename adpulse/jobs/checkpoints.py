"""Jobs about the checkpoint: which rows the next refresh takes, and where it resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import quality
from adpulse.operators.checkpoint import filter_after_checkpoint, read_checkpoint, rows_counted_by
from adpulse.operators.corrections import event_versions, reconcile_served
from adpulse.operators.ledger import run_ledger
from adpulse.sources.tables import read_named


def tracking_after_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch the next refresh processes: rows strictly newer than the committed checkpoint."""
    checkpoint = read_checkpoint(read_named(spark, base_dir, "etl_runs"))
    return filter_after_checkpoint(read_named(spark, base_dir, "tracking"), checkpoint)


def next_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checkpoint the next run would save (greatest batch ``ts``) and the batch size."""
    batch = tracking_after_checkpoint(spark, base_dir)
    return batch.agg(F.max("ts").alias("new_checkpoint"), F.count(F.lit(1)).alias("batch_rows"))


def resume_from_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a restarted refresh resumes: the committed checkpoint, its run, and the rows beyond it."""
    checkpoint = read_checkpoint(read_named(spark, base_dir, "etl_runs"))
    tracking = read_named(spark, base_dir, "tracking")
    if checkpoint.exists:
        beyond = filter_after_checkpoint(tracking, checkpoint)
        ck_col = checkpoint.literal()
        run_col = F.lit(checkpoint.run_id).cast("long")
    else:
        beyond = tracking
        ck_col = F.lit(None).cast("timestamp")
        run_col = F.lit(None).cast("long")
    return beyond.agg(
        F.count(F.lit(1)).alias("batch_rows"), F.max("ts").alias("batch_max_ts")
    ).select(ck_col.alias("checkpoint"), run_col.alias("resumed_after_run"), "batch_rows", "batch_max_ts")


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the second load that the next refresh would never process, with why and how late."""
    checkpoint = read_checkpoint(read_named(spark, base_dir, "etl_runs"))
    return quality.late_event_audit(read_named(spark, base_dir, "tracking_resends"), checkpoint)


def refresh_run_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """What did each refresh cover? Checkpoint range, rows, totals, spend and seconds per run."""
    return run_ledger(read_named(spark, base_dir, "etl_runs"), read_named(spark, base_dir, "tracking"))


def reconcile_served_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What do late and re-sent events cost? Served campaign totals beside those of the event table after both loads."""
    checkpoint = read_checkpoint(read_named(spark, base_dir, "etl_runs"))
    loads = [read_named(spark, base_dir, name) for name in ("tracking", "tracking_resends")]
    return reconcile_served(event_versions(rows_counted_by(loads[0], checkpoint), loads), checkpoint)
