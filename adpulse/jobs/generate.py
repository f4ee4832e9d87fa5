"""Generating synthetic tracking rows from the dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.checkpoint import micros_of
from adpulse.operators.generate import generate_tracking as generate
from adpulse.sources.tables import read_named

DEFAULT_ROWS = 1_000_000
DEFAULT_SEED = 42
DEFAULT_START = micros_of(dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))


def generate_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    """A million synthetic events, one every half second from 1 September 2025."""
    return generate(
        spark,
        read_named(spark, base_dir, "publishers"),
        read_named(spark, base_dir, "job_posts"),
        DEFAULT_ROWS,
        seed=DEFAULT_SEED,
        start_micros=DEFAULT_START,
    )
