"""Writers: split outputs written in one pass, and the keyed event table."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.id_filter import key_bitmap, maybe_in, surely_not_in
from adpulse.operators.quality import split_latest
from adpulse.schemas import ENRICHED_SCHEMA, SPECS_BY_NAME, TRACKING_SCHEMA
from adpulse.sources.tables import conform


#: Shuffled rows are dealt out to tasks of at most about this size, as far as a bucket has more of them.
ROWS_PER_TASK = 1_000_000


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task that writes up to ``most`` partitions keep a file open for each, instead of sorting its rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most + 1))  # Spark starts to sort as soon as this many files are open
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def append_enriched_events(enriched: DataFrame, path: str) -> None:
    """Append enriched rows to a keyless Parquet log; repeated rows are kept."""
    conform(enriched, ENRICHED_SCHEMA, source="enriched rows").write.mode("append").parquet(path)


def conform_serving_table(df: DataFrame, name: str) -> DataFrame:
    """A serving table with exactly its declared columns, in order, cast to their declared types.

    Totals become 64-bit integers and averages doubles; a missing column fails.
    """
    schema = SPECS_BY_NAME[name].schema()
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


class KeyedEventTable:
    """The event table keyed by ``event_id``, split into buckets by a hash of the key.

    Layout under ``root``::

        buckets/bucket=<b>/load=<n>/   all rows of bucket b as of load n
        manifest/                      one small file per finished load: the buckets it wrote

    A load rewrites the buckets that hold its keys and leaves the others alone. Every key has one row in its
    bucket's newest copy, so reading is a plain scan without a shuffle. Of a key's rows the latest load's
    holds (within a load the latest by ts, ties: greatest row). Of a large
    load only rows of keys that repeat are shuffled; the others, like the stored ones, are written by the task
    that reads them, which gives each task a file in every bucket.

    The manifest entry is written after the data, so readers (which go by the manifest) never see a partial
    write, and nothing a reader may use is overwritten: earlier states stay readable. The number of buckets is
    fixed by the first load; a large bucket has several files. All listing goes through Spark, so
    ``root`` may be on any shared storage.
    """

    MANIFEST = T.StructType([T.StructField(c, T.LongType()) for c in ("load", "bucket", "n_buckets")])

    def __init__(self, spark: SparkSession, root: str, key: str = "event_id", n_buckets: int = 16):
        self.spark = spark
        self.root = root
        self.key = key
        self.n_buckets = n_buckets

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.MANIFEST).parquet(os.path.join(self.root, "manifest"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.MANIFEST)

    def _newest(self, upto: int | None = None) -> dict[int, int]:
        """For each bucket with rows, the load that wrote it last."""
        entries = self._manifest()
        if upto is not None:
            entries = entries.where(F.col("load") <= upto)
        rows = entries.groupBy("bucket").agg(F.max("load").alias("load"), F.max("n_buckets").alias("n")).collect()
        if any(row.n != self.n_buckets for row in rows):
            raise ValueError(f"the table has {rows[0].n} buckets, not {self.n_buckets}")
        return {row.bucket: row.load for row in rows}

    def _read(self, buckets: dict[int, int]) -> DataFrame:
        if not buckets:
            return self.spark.createDataFrame([], TRACKING_SCHEMA)
        paths = [os.path.join(self.root, "buckets", f"bucket={b}", f"load={n}") for b, n in sorted(buckets.items())]
        return self.spark.read.schema(TRACKING_SCHEMA).parquet(*paths)

    def read(self, upto: int | None = None) -> DataFrame:
        """The table as of load ``upto`` (default: the latest load)."""
        return self._read(self._newest(upto))

    def _without(self, stored: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The stored rows whose keys are not in ``rows``: most of them as they are, and a few that had to be shuffled."""
        loaded = key_bitmap(rows, self.key)
        keys = rows.select(F.col(self.key).alias("_loaded")).distinct()
        others = maybe_in(stored, loaded, self.key).join(keys, F.col(self.key).eqNullSafe(F.col("_loaded")), "left_anti")
        return surely_not_in(stored, loaded, self.key), others

    def load(self, rows: DataFrame) -> int:
        """Put a load's rows in place of those with the same keys; returns its number."""
        columns = TRACKING_SCHEMA.fieldNames()
        number = (self._manifest().agg(F.max("load")).first()[0] or 0) + 1
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).alias("bucket")
        touched = {row.bucket: row["count"] for row in rows.groupBy(bucket).count().collect()}  # at most n_buckets
        # Repeated keys of a load shrink before they move, so no key can fill a task.
        single, latest = split_latest(rows.select(*columns), self.key)
        found = {b: n for b, n in self._newest().items() if b in touched}
        stored = self._read(found)
        copied, others = self._without(stored, rows) if found else (stored, stored)
        parts = max(touched.values(), default=0) // ROWS_PER_TASK + 1
        part = F.pmod(F.xxhash64(self.key, F.lit(0)), F.lit(parts))
        moved = latest.union(others)
        small = sum(touched.values()) <= ROWS_PER_TASK
        if small:  # a small load gets few files
            merged = copied.union(moved.union(single).repartition(bucket, part))
        else:
            merged = copied.union(single).union(moved.repartition(bucket, part))
        if small and stored.rdd.getNumPartitions() <= 1:
            merged = merged.coalesce(1)  # one file for each bucket
        merged = merged.select(bucket, F.lit(number).cast("long").alias("load"), *columns)
        writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "load")
        with unsorted_partitions(self.spark, self.n_buckets):
            writer.parquet(os.path.join(self.root, "buckets"))
        entries = self.spark.createDataFrame([(number, b, self.n_buckets) for b in touched], self.MANIFEST)
        entries.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "manifest"))
        return number
