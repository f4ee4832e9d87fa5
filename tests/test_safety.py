"""Cases in which totals could be lost or counted twice, and rows could meet in one task."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adpulse.functions.events import epoch_day_utc, hour_utc, iso_weekday_utc
from adpulse.jobs import streams
from adpulse.operators.dimensions import lookup_join
from adpulse.plans.incremental import run_incremental
from adpulse.plans.store import ServingStore
from adpulse.session import new_work_dir
from adpulse.streaming.refresh import RefreshBatch
from tests.builders import event, frame


def impressions(store):
    return store.read_table("campaign_summary").agg(F.sum("total_impressions")).first()[0]


def store_for(spark, name):
    return ServingStore(spark, new_work_dir(spark, name))


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [event(f"e{i}", f"2024-01-01 {i:02d}:00:00", 1, 1, 100, 10, 1, 1, 5) for i in range(8)]
    table = str(tmp_path / "tracking.parquet")
    frame(spark, rows).repartition(4).write.parquet(table)
    store = streams.stream_store(spark, str(tmp_path), max_files_per_trigger=1)
    assert store.runs().count() > 1
    assert sorted(r.event_id for r in store.event_log().collect()) == [f"e{i}" for i in range(8)]
    assert impressions(store) == 800


def test_stream_reads_a_table_in_one_file(spark, tmp_path):
    frame(spark, [event("a", "2024-01-01 00:00:00", 1, 1, 100, 10, 1, 1, 5)]).toPandas().to_parquet(tmp_path / "tracking.parquet", coerce_timestamps="us")
    assert streams.refresh_stream(spark, str(tmp_path)).count() == 1


def test_rows_without_a_time_are_counted_once(spark):
    store = store_for(spark, "nulls")
    rows = frame(spark, [event("a", None, 1, 1, 100, 10, 1, 1, 5)])
    assert run_incremental(store, rows).status == "committed"
    assert run_incremental(store, rows).status == "empty"
    assert impressions(store) == 100


def test_late_stream_file_does_not_move_the_checkpoint_back(spark):
    store = store_for(spark, "late")
    new = event("new", "2024-01-05 00:00:00", 1, 1, 100, 10, 1, 1, 5)
    late = event("late", "2024-01-01 00:00:00", 1, 1, 100, 10, 1, 1, 5)
    run_incremental(store, frame(spark, [new]))
    RefreshBatch(store, "stream")(frame(spark, [late]), 0)
    assert run_incremental(store, frame(spark, [new, late])).status == "empty"
    assert impressions(store) == 200


def test_missing_files_of_a_committed_run_are_an_error(spark):
    store = store_for(spark, "gone")
    rows = [event(str(day), f"2024-01-0{day} 00:00:00", 1, 1, 100, 10, 1, 1, 5) for day in (1, 2, 3)]
    run_incremental(store, frame(spark, rows[:1]))
    os.rename(store.run_path("deltas", 1), store.run_path("deltas", 1) + "-elsewhere")
    with pytest.raises(AnalysisException):
        store.read_table("campaign_summary")
    run_incremental(store, frame(spark, rows[:2]))
    with pytest.raises(AnalysisException):
        store.read_table("campaign_summary")
    with pytest.raises(ValueError, match="no serving tables as of run 0"):
        store.read_table("campaign_summary", version=0)


def test_null_ids_spread_over_tasks(spark):
    facts = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 50).alias("job_id"), F.col("id").cast("string").alias("event_id"))
    dim = spark.range(40).select(F.col("id").alias("job_id"), F.lit("x").alias("label"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(facts, dim, "job_id", max_rows=10, hot_min_rows=1_000_000)
        tasks = joined.where("job_id IS NULL").groupBy(F.spark_partition_id()).count().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
        plain = lookup_join(facts, dim, "job_id")
        assert joined.exceptAll(plain).count() == plain.exceptAll(joined).count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_times_far_ahead_are_exact(spark):
    row = spark.sql("SELECT timestamp'2600-01-01 05:59:59.999999+00:00' AS ts")
    assert tuple(row.select(hour_utc(), iso_weekday_utc(), epoch_day_utc()).first()) == (5, 3, 230103)
