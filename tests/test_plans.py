"""Physical plans: pushed filters, pruned columns, bounded broadcasts, one scan, no Python."""

from adpulse.jobs import checkpoints, summaries
from adpulse.operators.enrich import enrich_events
from adpulse.operators.summaries import summarize_long
from adpulse.sources.tables import read_named


def plan(df) -> str:
    """The physical plan; after execution, only adaptive execution's final plan."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def no_python(text: str) -> bool:
    return "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_checkpoint_filter_reaches_the_scan(spark, sf01):
    text = plan(checkpoints.tracking_after_checkpoint(spark, sf01))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in text


def test_summary_reads_only_needed_columns(spark, sf01):
    text = plan(summaries.hourly_stats(spark, sf01))
    assert "ReadSchema: struct<impressions:int,clicks:int,apply_count:int,hour:int>" in text
    assert no_python(text)


def test_all_summaries_share_one_scan_and_one_shuffle(spark, sf01):
    df = summarize_long(enrich_events(read_named(spark, sf01, "tracking")))
    text = plan(df)
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1
    assert "Expand" in text
    assert no_python(text)


def test_checkpoint_prunes_date_partitions(spark, sf01):
    from pyspark.sql import functions as F

    from adpulse.operators.checkpoint import Checkpoint, filter_after_checkpoint, micros_of
    from adpulse.operators.summaries import event_date_utc
    from adpulse.session import new_work_dir
    from tests.builders import ts

    path = new_work_dir(spark, "test-partitioned")
    tracking = read_named(spark, sf01, "tracking")
    tracking.withColumn("event_date", event_date_utc()).write.partitionBy("event_date").parquet(path)
    partitioned = spark.read.parquet(path)
    checkpoint = Checkpoint(micros_of(ts("2025-11-20 12:00:00")), 1)
    batch = filter_after_checkpoint(partitioned, checkpoint, date_partition="event_date")
    text = plan(batch)
    assert "PartitionFilters: [isnotnull(event_date" in text and "2025-11-20" in text
    expected = filter_after_checkpoint(tracking, checkpoint).count()
    assert batch.count() == expected
    assert batch.where(F.col("event_date") < F.lit("2025-11-20").cast("date")).count() == 0
