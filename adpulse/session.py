"""Session settings and the shared work folder.

Jobs that write state (the event log, serving tables, run log, stream
progress) put it under the folder the cluster names in ``spark.checkpoint.dir``,
which must be storage every executor and the driver share.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC rendering of timestamps and adaptive execution
# (partition coalescing and skew-join splitting at run time).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "adpulse", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Rows sent to a Python worker at once where they hold whole texts.
TEXT_ROWS_PER_BATCH = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Run jobs that pass whole texts to Python workers with few rows in a batch.

    Executor and worker each hold a task's batch outside the heap, more than once while it grows. It takes
    effect when a job runs, so collect or checkpoint inside.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(TEXT_ROWS_PER_BATCH))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (set by the cluster, or by tests)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
    return value


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one job's state under the shared folder."""
    return os.path.join(shared_dir(spark), "adpulse", f"{purpose}-{uuid.uuid4().hex[:12]}")
