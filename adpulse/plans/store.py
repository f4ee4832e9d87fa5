"""A folder-backed store for the event log, the serving tables and the run log.

Layout under ``root``::

    run_log/                           one small file per committed run (the commit point)
    event_log/run_id=<n>/              enriched rows of run n
    deltas/run_id=<n>/                 what run n adds to the serving tables: its batch summaries
    tables/run_id=<n>/summary=<name>/  full copy of serving table <name> as of run n, for some runs
    full_copies/                       one small file per finished full copy

A run writes the summaries of its own batch only, so it costs what the batch
costs, however many keys the serving tables hold. Reading a table merges the
newest full copy with the batches after it in one aggregation. A full copy is
made now and then, which bounds the number of batches that a read merges.
The five tables share one wide layout (see
:func:`adpulse.operators.summaries.summarize_sets`), so one job writes or
merges all of them.

A run writes everything under its own ``run_id`` in overwrite mode and appends
its run-log row last. Readers only look at committed runs, so a run that died
half-way is invisible and its rerun, which reuses the same id, overwrites the
leftovers: every write is idempotent and nothing is counted twice. What a
committed run wrote is never changed, so earlier states stay readable. One
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.events import timestamp_from_micros
from adpulse.operators.checkpoint import COMMITTED, Checkpoint, micros_of
from adpulse.operators.dimensions import bounded_broadcast
from adpulse.operators.merge import SEQ, merge_wide_tagged
from adpulse.operators.summaries import split_sets, to_wide, wide_schema
from adpulse.schemas import ENRICHED_SCHEMA, RUN_LOG_SCHEMA, SPECS_BY_NAME

STORE_RUN_SCHEMA = T.StructType(
    list(RUN_LOG_SCHEMA.fields)
    + [
        T.StructField("stream_epoch", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("stream_source", T.StringType()),
    ]
)
FULL_COPY_SCHEMA = T.StructType([T.StructField("run_id", T.LongType())])
#: A batch summary row that doesn't replace averages (it only corrects totals) has false in this column.
REPLACES = "replaces"
#: Runs between two full copies of the serving tables.
FULL_COPY_EVERY = 16

REFRESH = "refresh"
RESET = "reset"
ADOPTED = "adopted"


@dataclass(frozen=True)
class StoreStatus:
    """What the run log says: the checkpoint, the state version and the next id."""

    checkpoint: Checkpoint
    state_version: int | None
    next_run_id: int
    last_stream_epoch: int | None
    last_reset: int | None = None
    refreshed: bool = False  # whether a run of this store has been committed


def now_micros() -> int:
    return micros_of(dt.datetime.now(dt.timezone.utc))


class ServingStore:
    """Serving tables, event log and run log kept under one folder."""

    def __init__(self, spark: SparkSession, root: str, full_copy_every: int = FULL_COPY_EVERY):
        self.spark = spark
        self.root = root
        self.full_copy_every = full_copy_every

    # paths
    @property
    def run_log_path(self) -> str:
        return os.path.join(self.root, "run_log")

    @property
    def event_log_path(self) -> str:
        return os.path.join(self.root, "event_log")

    def run_path(self, area: str, run_id: int) -> str:
        return os.path.join(self.root, area, f"run_id={run_id}")

    @property
    def full_copies_path(self) -> str:
        return os.path.join(self.root, "full_copies")

    def tables_path(self, run_id: int) -> str:
        return os.path.join(self.root, "tables", f"run_id={run_id}")

    # run log
    def _read_log(self, path: str, schema: T.StructType) -> DataFrame:
        """A log of small files; empty before its first entry."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        """Every run-log row (adopted history and runs of this store)."""
        return self._read_log(self.run_log_path, STORE_RUN_SCHEMA)

    def status(self) -> StoreStatus:
        """Checkpoint, state version, next run id and last stream epoch, in one small aggregation."""
        runs = self.runs()
        committed = F.col("status") == COMMITTED
        with_ts = committed & F.col("last_ts").isNotNull()
        row = runs.agg(
            F.max(F.when(with_ts, F.struct(F.col("run_id"), F.unix_micros("last_ts").alias("us")))).alias("ck"),
            F.max(F.when(committed, F.col("run_id"))).alias("version"),
            F.max("run_id").alias("max_id"),
            F.max(F.when(committed, F.col("stream_epoch"))).alias("epoch"),
            F.max(F.when(committed & (F.col("kind") == RESET), F.col("run_id"))).alias("reset"),
            F.max(committed & (F.coalesce("kind", F.lit(REFRESH)) != ADOPTED)).alias("refreshed"),
        ).first()
        ck = row["ck"]
        if ck is not None and row["reset"] is not None and ck["run_id"] < row["reset"]:
            ck = None  # a backfill replaces the checkpoints before it, too
        checkpoint = Checkpoint(int(ck["us"]), int(ck["run_id"])) if ck is not None else Checkpoint(None, None)
        max_id = row["max_id"]
        return StoreStatus(
            checkpoint=checkpoint,
            state_version=row["version"],
            next_run_id=(max_id + 1) if max_id is not None else 1,
            last_stream_epoch=row["epoch"],
            last_reset=row["reset"],
            refreshed=bool(row["refreshed"]),
        )

    def commit(
        self,
        run_id: int,
        started_us: int,
        last_ts_us: int | None,
        *,
        stream_epoch: int | None = None,
        stream_source: str | None = None,
        status: str = COMMITTED,
        kind: str = REFRESH,
    ) -> None:
        """Append the run's log row; this is the last write of a run and makes it visible.

        A ``reset`` run (a backfill) replaces everything before it: the event
        log then starts at that run.
        """
        row = self.spark.range(1).select(
            F.lit(run_id).cast("long").alias("run_id"),
            timestamp_from_micros(started_us).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
            F.lit(status).alias("status"),
            (timestamp_from_micros(last_ts_us) if last_ts_us is not None else F.lit(None).cast("timestamp")).alias(
                "last_ts"
            ),
            F.lit(stream_epoch).cast("long").alias("stream_epoch"),
            F.lit(kind).alias("kind"),
            F.lit(stream_source).cast("string").alias("stream_source"),
        )
        row.coalesce(1).write.mode("append").parquet(self.run_log_path)

    def last_epoch(self, stream_source: str) -> int | None:
        """The greatest micro-batch id applied from the stream whose progress lives in ``stream_source``."""
        runs = self.runs().where((F.col("status") == COMMITTED) & (F.col("stream_source") == F.lit(stream_source)))
        return runs.agg(F.max("stream_epoch")).first()[0]

    def adopt(self, run_history: DataFrame | None = None, states: dict[str, DataFrame] | None = None) -> None:
        """Start this store from an existing run history and serving tables.

        The history's last committed run becomes the version of the adopted
        tables, and its checkpoint the one the next refresh starts from.
        """
        if run_history is not None:
            history = run_history.select(*[F.col(f.name).cast(f.dataType) for f in RUN_LOG_SCHEMA.fields])
            extra = {
                "stream_epoch": F.lit(None).cast("long"),
                "kind": F.lit(ADOPTED),
                "stream_source": F.lit(None).cast("string"),
            }
            history.withColumns(extra).coalesce(1).write.mode("append").parquet(self.run_log_path)
        version = self.status().state_version
        if version is None:
            version = 0
            self.commit(0, now_micros(), None, kind=ADOPTED)
        self.write_wide(version, self.empty_wide())
        for name, df in (states or {}).items():
            self.write_table(name, version, df)
        self._record_full_copy(version)

    # serving tables
    def empty_table(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SPECS_BY_NAME[name].schema())

    def empty_wide(self) -> DataFrame:
        return self.spark.createDataFrame([], wide_schema())

    def _parts(self, version: int) -> tuple[int | None, list[int]]:
        """The full copy and the later runs that make up the serving tables as of run ``version``."""
        copies = self._read_log(self.full_copies_path, FULL_COPY_SCHEMA).where(F.col("run_id") <= version)
        copy = copies.agg(F.max("run_id")).first()[0]
        kind = F.coalesce("kind", F.lit(REFRESH))
        later = self.runs().where((F.col("status") == COMMITTED) & (kind != ADOPTED) & (F.col("run_id") <= version))
        if copy is not None:
            later = later.where(F.col("run_id") > copy)
        found = later.agg(F.sort_array(F.collect_set("run_id")).alias("ids"), F.max(F.when(kind == RESET, F.col("run_id"))).alias("reset")).first()
        if found["reset"] is None:
            return copy, found["ids"]
        return None, [run_id for run_id in found["ids"] if run_id >= found["reset"]]

    def read_wide(self, version: int | None) -> DataFrame:
        """All serving tables as of run ``version`` in the wide layout (empty before the first run).

        A committed run whose files are missing is an error: totals would be too small.
        """
        if version is None:
            return self.empty_wide()
        copy, later = self._parts(version)
        if copy is None and not later:
            raise ValueError(f"the store has no serving tables as of run {version}")
        columns = wide_schema().fieldNames()
        state = self.spark.read.schema(wide_schema()).parquet(self.tables_path(copy)) if copy is not None else self.empty_wide()
        if not later:
            return state
        schema = T.StructType([*wide_schema().fields, T.StructField(REPLACES, T.BooleanType()), T.StructField("run_id", T.LongType())])
        reader = self.spark.read.schema(schema).option("basePath", os.path.join(self.root, "deltas"))
        changes = reader.parquet(*[self.run_path("deltas", run_id) for run_id in later])
        changes = changes.withColumn(SEQ, F.when(F.coalesce(REPLACES, F.lit(True)), F.col("run_id")))
        oldest = F.lit(-(2**62)).cast("long")
        return merge_wide_tagged(state.withColumn(SEQ, oldest).unionByName(changes.select(*columns, SEQ)), columns)

    def _record_full_copy(self, version: int) -> None:
        self.spark.range(1).select(F.lit(version).cast("long").alias("run_id")).write.mode("append").parquet(self.full_copies_path)

    def write_full_copy(self, version: int | None = None) -> None:
        """Write all serving tables as of a committed run (default: the latest), so that reads merge fewer batches."""
        version = version if version is not None else self.status().state_version
        if version is None or not self._parts(version)[1]:
            return
        self.write_wide(version, self.read_wide(version))
        self._record_full_copy(version)

    def copy_if_due(self, run_id: int) -> None:
        """Write a full copy after every ``full_copy_every``-th run."""
        if run_id % self.full_copy_every == 0:
            self.write_full_copy(run_id)

    def write_wide(self, run_id: int, wide: DataFrame) -> None:
        """Write all serving tables as of run ``run_id`` (overwrite: idempotent)."""
        cols = [f.name for f in wide_schema().fields]
        wide.select(*cols).write.mode("overwrite").partitionBy("summary").parquet(self.tables_path(run_id))

    def read_table(self, name: str, version: int | None = None) -> DataFrame:
        """Serving table ``name`` with its declared columns as of ``version`` (default: latest)."""
        if version is None:
            version = self.status().state_version
        return split_sets(self.read_wide(version), SPECS_BY_NAME[name])

    def write_table(self, name: str, run_id: int, df: DataFrame) -> None:
        """Write one serving table of run ``run_id``, leaving the others of that run in place."""
        spec = SPECS_BY_NAME[name]
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema().fields])
        cols = [f.name for f in wide_schema().fields]
        to_wide(typed, spec).select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "summary"
        ).parquet(self.tables_path(run_id))

    # batch summaries
    def write_deltas(self, run_id: int, wide: DataFrame) -> None:
        wide.write.mode("overwrite").parquet(self.run_path("deltas", run_id))

    def read_deltas(self, run_id: int) -> DataFrame:
        return self.spark.read.parquet(self.run_path("deltas", run_id))

    # event log
    def write_event_log(self, run_id: int, enriched: DataFrame) -> None:
        """Write the run's enriched rows under its id (append-only log, idempotent per run)."""
        enriched.select(*[f.name for f in ENRICHED_SCHEMA.fields]).write.mode("overwrite").parquet(
            self.run_path("event_log", run_id)
        )

    def read_event_log_run(self, run_id: int) -> DataFrame:
        return self.spark.read.schema(ENRICHED_SCHEMA).parquet(self.run_path("event_log", run_id))

    def event_log(self) -> DataFrame:
        """The log of committed runs since the last reset; the semi-join lets Spark prune other run folders."""
        schema = T.StructType(list(ENRICHED_SCHEMA.fields) + [T.StructField("run_id", T.LongType())])
        try:
            log = self.spark.read.schema(schema).option("basePath", self.event_log_path).parquet(self.event_log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND" or self.status().refreshed:
                raise
            return self.spark.createDataFrame([], ENRICHED_SCHEMA)
        committed = self.runs().where(F.col("status") == COMMITTED)
        reset = self.status().last_reset
        if reset is not None:
            committed = committed.where(F.col("run_id") >= F.lit(reset))
        committed = committed.select("run_id").distinct()
        return log.join(bounded_broadcast(committed), on="run_id", how="left_semi").select(
            *[f.name for f in ENRICHED_SCHEMA.fields]
        )

    def export(self, target_dir: str) -> None:
        """Write the event log and the five serving tables, with declared types, to ``target_dir/<name>``.

        Each table is written in overwrite mode, which replaces an earlier
        export the way dropping and recreating the tables would.
        """
        self.event_log().write.mode("overwrite").parquet(os.path.join(target_dir, "enriched_events"))
        for name in SPECS_BY_NAME:
            self.read_table(name).write.mode("overwrite").parquet(os.path.join(target_dir, name))
