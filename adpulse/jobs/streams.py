"""Streaming refresh jobs: the tracking table read as a stream into a fresh store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.summaries import N_EVENTS
from adpulse.plans.store import ServingStore
from adpulse.schemas import CAMPAIGN_SUMMARY, TRACKING_SCHEMA
from adpulse.session import new_work_dir
from adpulse.sources.tables import table_path
from adpulse.streaming.refresh import read_tracking_stream, run_stream_to_end


def stream_store(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, corrections: bool = False) -> ServingStore:
    """Stream ``tracking.parquet`` of ``base_dir`` into a new store and return it when done."""
    root = new_work_dir(spark, "stream")
    store = ServingStore(spark, os.path.join(root, "store"))
    path = table_path(base_dir, "tracking")
    files = spark.read.schema(TRACKING_SCHEMA).parquet(path).inputFiles()
    if [os.path.basename(f) for f in files] == [os.path.basename(path)]:
        # A stream reads folders: for a table in one file, the folder that holds it, narrowed to its name.
        folder, glob = base_dir, os.path.basename(path)
    else:
        folder, glob = path, None
    stream = read_tracking_stream(spark, folder, file_glob=glob, max_files_per_trigger=max_files_per_trigger)
    run_stream_to_end(stream, store, os.path.join(root, "progress"), corrections=corrections)
    return store


def refresh_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign serving table once the stream has read the whole table."""
    return stream_store(spark, base_dir).read_table("campaign_summary")


def stream_enriched_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched event log written by the stream, each row once."""
    return stream_store(spark, base_dir).event_log()


def stream_publisher_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher serving table (keyed by id) once the stream has read the whole table."""
    return stream_store(spark, base_dir).read_table("publisher_summary")


def stream_industry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry serving table once the stream has read the whole table."""
    return stream_store(spark, base_dir).read_table("industry_summary")


def stream_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly serving table once the stream has read the whole table."""
    return stream_store(spark, base_dir).read_table("hourly_stats")


def stream_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday serving table once the stream has read the whole table."""
    return stream_store(spark, base_dir).read_table("daily_stats")


def corrected_totals(store: ServingStore) -> DataFrame:
    """Served campaign totals with the number of events behind them; campaigns that lost all events are left out."""
    rows = store.read_wide(store.status().state_version).where((F.col("summary") == CAMPAIGN_SUMMARY.name) & (F.col(N_EVENTS) > 0))
    return rows.select("campaign_id", F.col(N_EVENTS).alias("n_events"), *[F.col(f"sum_{src}").alias(name) for name, src in CAMPAIGN_SUMMARY.sums])


def stream_corrected_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live campaign totals in which an event that was sent again counts once, with its newest version."""
    return corrected_totals(stream_store(spark, base_dir, corrections=True))
