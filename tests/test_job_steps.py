"""What the stateful jobs must leave behind besides their returned table."""

from pyspark.sql import functions as F
from adpulse.jobs.merges import STANDARD_CUTS
from adpulse.operators.checkpoint import batch_number
from adpulse.plans.backfill import backfill
from adpulse.plans.incremental import run_incremental
from adpulse.plans.replay import replay
from adpulse.plans.store import ServingStore
from adpulse.session import new_work_dir
from adpulse.sources.tables import read_named


def test_replay_commits_one_checkpoint_per_run_and_logs_rows_once(spark, sf01):
    tracking = read_named(spark, sf01, "tracking")
    store = ServingStore(spark, new_work_dir(spark, "test-replay"))
    reports = replay(store, tracking, STANDARD_CUTS)
    assert [r.status for r in reports] == ["committed"] * 3
    per_batch = (
        tracking.withColumn("b", batch_number(STANDARD_CUTS))
        .groupBy("b")
        .agg(F.max(F.unix_micros("ts")).alias("m"))
        .orderBy("b")
        .collect()
    )
    assert [r.checkpoint_after for r in reports] == [r.m for r in per_batch]
    runs = store.runs().where(F.col("status") == "committed").orderBy("run_id").collect()
    assert [r.run_id for r in runs] == [1, 2, 3]
    assert store.event_log().count() == tracking.count()


def test_backfill_writes_all_tables_and_commits_greatest_ts(spark, sf01):
    tracking = read_named(spark, sf01, "tracking")
    store = ServingStore(spark, new_work_dir(spark, "test-backfill"))
    run_incremental(store, tracking.where(F.col("ts") < F.lit("2025-10-01").cast("timestamp")))
    backfill(store, tracking)
    greatest = tracking.agg(F.max(F.unix_micros("ts"))).first()[0]
    assert store.status().checkpoint.ts_micros == greatest
    assert store.event_log().count() == tracking.count()
    for name, key in [("campaign_summary", "campaign_id"), ("publisher_summary", "publisher_id"), ("industry_summary", "industry"), ("hourly_stats", "hour"), ("daily_stats", "day_of_week")]:
        table = store.read_table(name)
        assert table.count() > 0
        assert dict(table.dtypes)[key] in ("bigint", "string", "int")
    assert dict(store.read_table("campaign_summary").dtypes)["total_clicks"] == "bigint"
    exported = new_work_dir(spark, "test-export")
    store.export(exported)
    assert spark.read.parquet(f"{exported}/enriched_events").count() == tracking.count()
    assert spark.read.parquet(f"{exported}/daily_stats").count() == store.read_table("daily_stats").count()


def test_ingest_fails_on_a_type_mismatch(spark):
    import pytest

    from adpulse.sources.tables import SchemaMismatchError, scan_tracking

    path = new_work_dir(spark, "test-mismatch")
    # Made-up rows whose bid column is text instead of an integer.
    spark.createDataFrame([("e1", "12")], "event_id string, bid string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        scan_tracking(spark, path)


def test_catalog_names_every_job_with_a_description():
    from adpulse.jobs.catalog import JOBS
    from adpulse.jobs.reference import available

    assert set(available()) <= set(JOBS)
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_command_line_lists_and_writes(spark, sf001, capsys):
    from adpulse.__main__ import main

    assert main(["--list"]) == 0
    assert "campaign_summary" in capsys.readouterr().out
    out = new_work_dir(spark, "test-cli")
    assert main(["hourly_stats", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == read_named(spark, sf001, "tracking").select("hour").distinct().count()


def test_checkpoint_jobs_without_a_committed_run(spark, sf001):
    import datetime as dt

    from adpulse.jobs import checkpoints
    from adpulse.schemas import RUN_LOG_SCHEMA

    base = new_work_dir(spark, "test-no-checkpoint")
    tracking = read_named(spark, sf001, "tracking")
    tracking.write.parquet(f"{base}/tracking.parquet")
    read_named(spark, sf001, "tracking_resends").write.parquet(f"{base}/tracking_resends.parquet")
    started = dt.datetime(2025, 11, 2, tzinfo=dt.timezone.utc)
    # A made-up run history in which no run ever committed.
    spark.createDataFrame([(1, started, None, "failed", None), (2, started, None, "running", None)], RUN_LOG_SCHEMA).write.parquet(
        f"{base}/etl_runs.parquet"
    )
    resumed = checkpoints.resume_from_run_log(spark, base).first()
    assert resumed.checkpoint is None and resumed.resumed_after_run is None
    assert resumed.batch_rows == tracking.count()
    assert checkpoints.tracking_after_checkpoint(spark, base).count() == tracking.count()
    nxt = checkpoints.next_checkpoint(spark, base).first()
    assert nxt.batch_rows == tracking.count()
    late = checkpoints.late_event_audit(spark, base)
    resends = read_named(spark, sf001, "tracking_resends")
    assert late.count() == resends.where(F.col("ts").isNull()).count()
    assert {r.reason for r in late.collect()} <= {"null_ts"}
