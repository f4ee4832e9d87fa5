"""The streaming refresh survives a crash inside a micro-batch and applies each row once."""

import os

import pytest
from pyspark.sql import functions as F

from adpulse.plans.store import ServingStore
from adpulse.session import new_work_dir
from adpulse.sources.tables import read_named
from adpulse.streaming.refresh import read_tracking_stream, run_stream_to_end, start_refresh_stream


class Crash(RuntimeError):
    pass


@pytest.mark.parametrize("crash_at", ["serving_tables", "commit"])
def test_crash_then_restart_counts_every_row_once(spark, sf001, crash_at):
    tracking = read_named(spark, sf001, "tracking")
    root = new_work_dir(spark, "test-stream-crash")
    landing, progress = os.path.join(root, "landing"), os.path.join(root, "progress")
    for part in range(3):
        tracking.where(F.pmod(F.xxhash64("event_id"), F.lit(3)) == part).write.mode("append").parquet(landing)
    store = ServingStore(spark, os.path.join(root, "store"))
    seen = []

    def crash_on_second_batch(step):
        if step == crash_at:
            seen.append(step)
            if len(seen) == 2:
                raise Crash(step)

    stream = read_tracking_stream(spark, landing, max_files_per_trigger=1)
    first = start_refresh_stream(stream, store, progress, on_write=crash_on_second_batch)
    with pytest.raises(Exception):
        first.awaitTermination(300)
        if first.exception() is not None:
            raise RuntimeError(str(first.exception()))
    second = start_refresh_stream(read_tracking_stream(spark, landing, max_files_per_trigger=1), store, progress)
    second.awaitTermination(300)
    assert second.exception() is None
    assert store.event_log().count() == tracking.count()
    clicks = store.read_table("daily_stats").agg(F.sum("clicks")).first()[0]
    assert clicks == tracking.agg(F.sum("clicks")).first()[0]


def test_small_files_share_a_micro_batch(spark, sf001):
    tracking = read_named(spark, sf001, "tracking")
    root = new_work_dir(spark, "test-stream-volume")
    landing = os.path.join(root, "landing")
    tracking.repartition(6).write.parquet(landing)
    store = ServingStore(spark, os.path.join(root, "store"))
    run_stream_to_end(read_tracking_stream(spark, landing, max_bytes_per_trigger=1 << 30), store, os.path.join(root, "progress"))
    assert store.runs().count() == 1
    assert store.event_log().count() == tracking.count()
