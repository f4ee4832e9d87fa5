"""Checkpointed refresh jobs over a serving store kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.jobs.merges import STANDARD_CUTS
from adpulse.operators.checkpoint import read_checkpoint, rows_counted_by
from adpulse.operators.quality import latest_per_key
from adpulse.plans.backfill import backfill
from adpulse.plans.corrections import refresh_with_corrections as refresh_corrected
from adpulse.plans.corrections import remember_versions
from adpulse.plans.incremental import run_incremental as refresh
from adpulse.plans.replay import replay
from adpulse.plans.store import ServingStore
from adpulse.schemas import CAMPAIGN_SUMMARY
from adpulse.session import new_work_dir
from adpulse.sources.tables import read_named


def adopted_store(
    spark: SparkSession, base_dir: str, purpose: str, run_history: DataFrame | None = None
) -> ServingStore:
    """A new store that starts from the run history (default: ``etl_runs``) and the stored campaign summary."""
    store = ServingStore(spark, new_work_dir(spark, purpose))
    rollup = read_named(spark, base_dir, "campaign_rollup").select(*CAMPAIGN_SUMMARY.columns)
    history = run_history if run_history is not None else read_named(spark, base_dir, "etl_runs")
    store.adopt(history, {"campaign_summary": rollup})
    return store


def run_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """One refresh from the committed checkpoint; returns the campaign serving table."""
    store = adopted_store(spark, base_dir, "refresh")
    refresh(store, read_named(spark, base_dir, "tracking"))
    return store.read_table("campaign_summary")


def run_incremental_after_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """One refresh over the second load; rows at or before the checkpoint are not processed."""
    store = adopted_store(spark, base_dir, "refresh-resends")
    refresh(store, read_named(spark, base_dir, "tracking_resends"))
    return store.read_table("campaign_summary")


def replay_three_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three successive refreshes from an empty store, as the table grew past each cut."""
    store = ServingStore(spark, new_work_dir(spark, "replay"))
    replay(store, read_named(spark, base_dir, "tracking"), STANDARD_CUTS)
    return store.read_table("campaign_summary")


def backfill_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every serving table from all tracking rows as one batch."""
    store = ServingStore(spark, new_work_dir(spark, "backfill"))
    backfill(store, read_named(spark, base_dir, "tracking"))
    return store.read_table("campaign_summary")


def refresh_with_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running campaign totals after late and re-sent events, with the versions counted before withdrawn."""
    store = adopted_store(spark, base_dir, "corrections")
    loads = [read_named(spark, base_dir, name) for name in ("tracking", "tracking_resends")]
    remember_versions(store, latest_per_key(rows_counted_by(loads[0], read_checkpoint(read_named(spark, base_dir, "etl_runs")))))
    refresh_corrected(store, loads)
    return store.read_table("campaign_summary")
