"""A refresh that also takes in late and re-sent events.

Beside its serving tables the store keeps the event versions it has counted, under ``versions/run_id=<n>``.
A run writes only the events that changed since, each with the version it replaces; what this changes in the
campaign totals is derived from that written copy, and the run-log row commits versions, totals and
checkpoint together. A store is refreshed either this way or by
:func:`adpulse.plans.incremental.run_incremental`, not by both: if the last committed run kept no versions,
the next correction fails rather than count rows twice.

Most stored versions don't change in a run. Those of events that the loads don't hold are left out by a
bitmap of the incoming ids. Of the others, hashes are compared first, so whole rows are shuffled only for
events that changed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.corrections import campaign_changes, changed_keys, changed_versions, event_versions
from adpulse.operators.id_filter import key_bitmap, maybe_in
from adpulse.operators.summaries import to_wide
from adpulse.plans.incremental import RunReport
from adpulse.plans.store import REPLACES, ServingStore, now_micros
from adpulse.schemas import CAMPAIGN_SUMMARY, TRACKING_SCHEMA

VERSIONS_SCHEMA = T.StructType([*TRACKING_SCHEMA.fields, T.StructField("replaced", TRACKING_SCHEMA)])


def remember_versions(store: ServingStore, counted: DataFrame) -> None:
    """Tell a store which event rows its adopted totals hold, one per event."""
    rows = counted.select(*TRACKING_SCHEMA.fieldNames(), F.lit(None).cast(TRACKING_SCHEMA).alias("replaced"))
    rows.write.mode("overwrite").parquet(store.run_path("versions", store.status().state_version))


def _counted(store: ServingStore, version: int | None) -> DataFrame:
    """Every version written by a committed run, with its run_id."""
    schema = T.StructType([*TRACKING_SCHEMA.fields, T.StructField("run_id", T.LongType())])
    if version is None:
        return store.spark.createDataFrame([], schema)
    store.spark.read.schema(VERSIONS_SCHEMA).parquet(store.run_path("versions", version))  # fails if that run kept none
    return store.spark.read.schema(schema).parquet(os.path.join(store.root, "versions")).where(F.col("run_id") <= version)


def versions_to_compare(counted: DataFrame, loads: Sequence[DataFrame], key: str = "event_id", order: str = "run_id") -> tuple[DataFrame, list[DataFrame]]:
    """``counted`` and ``loads`` with all rows of the events that changed, and of few others."""
    incoming = loads[0].select(key)
    for load in loads[1:]:
        incoming = incoming.union(load.select(key))
    counted = maybe_in(counted, key_bitmap(incoming, key), key)
    changed = key_bitmap(changed_keys(counted, loads, key, order), key)
    return maybe_in(counted, changed, key), [maybe_in(load, changed, key) for load in loads]


def refresh_with_corrections(
    store: ServingStore, loads: Sequence[DataFrame], *, newest: bool = False, stream_epoch: int | None = None, stream_source: str | None = None
) -> RunReport:
    """Bring the campaign totals in line with the events as they are after all ``loads``.

    Events that the loads don't hold stay as they were counted, so it is enough to give what has arrived since
    the last run. A later load replaces an event's row; with ``newest``, the version with the greatest ``ts``
    holds, in whatever order versions arrive. Running it again over the same events changes nothing. The
    checkpoint becomes the greatest time of the changed events, unless it is later already. The other serving
    tables stay as they are.
    """
    status = store.status()
    run_id, started = status.next_run_id, now_micros()
    loads = [load.select(*TRACKING_SCHEMA.fieldNames()) for load in loads]
    counted, loads = versions_to_compare(_counted(store, status.state_version), loads)
    changed = changed_versions(event_versions(counted, loads, order="run_id"), newest)
    changed.write.mode("overwrite").parquet(store.run_path("versions", run_id))
    changed = store.spark.read.schema(VERSIONS_SCHEMA).parquet(store.run_path("versions", run_id))
    found = changed.agg(F.count("*").alias("n"), F.max(F.unix_micros("ts")).alias("last")).first()
    if not found.n:
        return RunReport("empty", None, status.checkpoint)
    store.write_deltas(run_id, to_wide(campaign_changes(changed), CAMPAIGN_SUMMARY, keep=[REPLACES]))
    last = max((t for t in (found.last, status.checkpoint.ts_micros) if t is not None), default=None)
    store.commit(run_id, started, last, stream_epoch=stream_epoch, stream_source=stream_source)
    store.copy_if_due(run_id)
    return RunReport("committed", run_id, status.checkpoint, last)
