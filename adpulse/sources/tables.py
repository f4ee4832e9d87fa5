"""Table readers with declared schemas.

Every reader binds columns by name and casts nothing silently: a source column
whose type differs from the declared one fails the job before any data is read
(the check only needs file metadata).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.schemas import JOB_POSTS_SCHEMA, PUBLISHERS_SCHEMA, RUN_LOG_SCHEMA, TRACKING_SCHEMA


class SchemaMismatchError(ValueError):
    """The source does not carry a declared column with its declared type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType, *, source: str = "source") -> DataFrame:
    """Select the declared columns in declared order, failing on a missing column or type mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{source} does not match its declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def scan_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` and conform it to ``schema``.

    Parquet is the default; any connector format (for example a key-value store
    connector) works by passing its name and options.
    """
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    df = reader.load(path) if path else reader.load()
    return conform(df, schema, source=path or fmt)


def scan_tracking(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """The 19-column tracking table."""
    return scan_table(spark, path, TRACKING_SCHEMA, **kwargs)


def scan_publishers(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    return scan_table(spark, path, PUBLISHERS_SCHEMA, **kwargs)


def scan_job_posts(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    return scan_table(spark, path, JOB_POSTS_SCHEMA, **kwargs)


def scan_run_log(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    return scan_table(spark, path, RUN_LOG_SCHEMA, **kwargs)


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` (declared schema where one exists)."""
    declared = {
        "tracking": TRACKING_SCHEMA,
        "tracking_resends": TRACKING_SCHEMA,
        "publishers": PUBLISHERS_SCHEMA,
        "job_posts": JOB_POSTS_SCHEMA,
        "etl_runs": RUN_LOG_SCHEMA,
    }
    path = table_path(base_dir, name)
    if name in declared:
        return scan_table(spark, path, declared[name])
    return spark.read.parquet(path)
