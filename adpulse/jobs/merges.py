"""Merging batch summaries into running ones, and the keyed event table across loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import merge as M
from adpulse.operators.checkpoint import batch_number, filter_after_checkpoint, micros_of, read_checkpoint
from adpulse.operators.enrich import enrich_events
from adpulse.operators.quality import upsert_by_key
from adpulse.operators.summaries import campaign_summary
from adpulse.schemas import CAMPAIGN_SUMMARY, DAILY_STATS, HOURLY_STATS, INDUSTRY_SUMMARY, PUBLISHER_SUMMARY, SummarySpec
from adpulse.session import new_work_dir
from adpulse.sources.sinks import KeyedEventTable
from adpulse.sources.tables import read_named

UTC = dt.timezone.utc

# Cut points of the three standard refresh batches: up to 1 October 2025 (with
# rows that have no time), up to 1 November 2025, and the rest.
STANDARD_CUTS = (
    micros_of(dt.datetime(2025, 10, 1, tzinfo=UTC)),
    micros_of(dt.datetime(2025, 11, 1, tzinfo=UTC)),
)


def _rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "campaign_rollup").select(*CAMPAIGN_SUMMARY.columns)


def merge_campaign_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored campaign summary after folding in the batch since the checkpoint."""
    checkpoint = read_checkpoint(read_named(spark, base_dir, "etl_runs"))
    batch = filter_after_checkpoint(read_named(spark, base_dir, "tracking"), checkpoint)
    return M.merge_campaign_summary(_rollup(spark, base_dir), campaign_summary(enrich_events(batch)))


def merge_resend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored campaign summary after adding the whole second load's summary."""
    delta = campaign_summary(enrich_events(read_named(spark, base_dir, "tracking_resends")))
    return M.merge_summary(_rollup(spark, base_dir), delta, ["campaign_id"], CAMPAIGN_SUMMARY.additive)


def fold_standard_batches(spark: SparkSession, base_dir: str, spec: SummarySpec, cuts=STANDARD_CUTS) -> DataFrame:
    """A serving table after merging the summaries of successive batches, from empty."""
    enriched = enrich_events(read_named(spark, base_dir, "tracking")).withColumn("batch", batch_number(cuts))
    return M.fold_batches(enriched, "batch", spec)


def merge_publisher_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running publisher summary (keyed by id) after the three standard batches."""
    return fold_standard_batches(spark, base_dir, PUBLISHER_SUMMARY)


def merge_industry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running industry summary after the three standard batches."""
    return fold_standard_batches(spark, base_dir, INDUSTRY_SUMMARY)


def merge_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hourly statistics after the three standard batches."""
    return fold_standard_batches(spark, base_dir, HOURLY_STATS)


def merge_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running weekday statistics after the three standard batches."""
    return fold_standard_batches(spark, base_dir, DAILY_STATS)


def campaign_spend_by_batch(spark: SparkSession, base_dir: str, cuts=STANDARD_CUTS) -> DataFrame:
    """Per (standard batch, campaign): totals including spend, to check merged against one-shot totals."""
    tracking = read_named(spark, base_dir, "tracking").withColumn("batch", batch_number(cuts))
    return tracking.groupBy("batch", "campaign_id").agg(
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
        F.sum(F.col("clicks").cast("long")).alias("total_clicks"),
        F.sum(F.col("apply_count").cast("long")).alias("total_applies"),
        F.sum("cost").alias("total_cost"),
    )


def upsert_tracking_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed event table written by loading tracking and then the second load."""
    table = KeyedEventTable(spark, new_work_dir(spark, "keyed-events"))
    table.load(read_named(spark, base_dir, "tracking"))
    table.load(read_named(spark, base_dir, "tracking_resends"))
    return table.read()


def campaign_summary_after_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign summary over the keyed event table, where re-sent events replace their first version.

    The keyed rows come straight from one aggregation over both loads; nothing
    needs to be written for a summary.
    """
    keyed = upsert_by_key([read_named(spark, base_dir, "tracking"), read_named(spark, base_dir, "tracking_resends")])
    return campaign_summary(enrich_events(keyed))
