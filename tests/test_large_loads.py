"""What large loads cost: nothing is sorted or shuffled that can be written where it was read."""

from pyspark.sql import functions as F
from adpulse.operators.id_filter import key_bitmap, maybe_in
from adpulse.schemas import TRACKING_SCHEMA
from adpulse.sources import sinks


def test_files_for_all_partitions_stay_open(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with sinks.unsorted_partitions(spark, 2):
        assert int(spark.conf.get(setting)) > 2  # at 2 open files Spark would go over to sorting
    assert spark.conf.get(setting) == before


def test_rows_of_single_keys_are_written_by_the_task_that_reads_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TASK", 50)
    own = {"event_id": F.col("id").cast("string"), "job_id": F.spark_partition_id()}
    columns = [own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRACKING_SCHEMA.fields]
    events = spark.range(0, 400, numPartitions=4).select(*columns).checkpoint()
    table = sinks.KeyedEventTable(spark, f"{tmp_path}/keyed", n_buckets=4)
    table.load(events)
    stored = table.read()
    assert sorted(r.event_id for r in stored.collect()) == sorted(str(i) for i in range(400))
    tasks = stored.groupBy(F.input_file_name()).agg(F.count_distinct("job_id").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] == 1


def test_a_million_keys_let_few_others_pass(spark):
    bitmap = key_bitmap(spark.range(1_000_000), "id")
    others = spark.range(1_000_000, 2_000_000)
    assert maybe_in(others, bitmap, "id").count() < 15_000
    assert maybe_in(spark.range(1000), bitmap, "id").count() == 1000
