"""Keeping the serving tables current as tracking files arrive.

Each micro-batch goes through the same steps as a checkpointed batch run
(:func:`adpulse.plans.incremental.apply_batch`): log, summarise, merge,
commit. The stream's own progress (source offsets) lives in the query's
checkpoint location; the store's run log records the last applied epoch, so a
micro-batch replayed after a failure is recognised and skipped, which makes
the ``foreachBatch`` sink exactly-once.

With ``corrections`` an event that is sent again counts once, with its newest version, however late it comes
(:func:`adpulse.plans.corrections.refresh_with_corrections` on each micro-batch). Only campaign totals are kept
then, and no event log.

Unlike the checkpointed batch run, the stream tracks files rather than event
time, so late and tied rows are counted too. The running averages describe the
last micro-batch holding each key, so they depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.plans.corrections import refresh_with_corrections
from adpulse.plans.incremental import WriteHook, apply_batch
from adpulse.plans.store import ServingStore
from adpulse.schemas import TRACKING_SCHEMA


def read_tracking_stream(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Tracking parquet files arriving in ``folder`` as a stream with the declared schema.

    A micro-batch has the same overhead whatever it holds. ``max_bytes_per_trigger`` bounds it by volume, so that
    many small files don't become many micro-batches; give either this or ``max_files_per_trigger``.
    ``options`` go to the file source as they are; for a long-running stream,
    ``{"cleanSource": "archive", "sourceArchiveDir": ...}`` moves processed
    files away so that listing the folder stays cheap.
    """
    reader = spark.readStream.schema(TRACKING_SCHEMA).options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


class RefreshBatch:
    """The ``foreachBatch`` function: apply each new epoch to the store exactly once.

    ``source`` names the stream (its progress folder): micro-batch ids restart
    for a new progress folder, so they are compared only with those applied
    from the same source.
    """

    def __init__(self, store: ServingStore, source: str, on_write: WriteHook | None = None, corrections: bool = False):
        self.store = store
        self.source = source
        self.on_write = on_write
        self.corrections = corrections

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        last = self.store.last_epoch(self.source)
        if last is not None and epoch_id <= last:
            return
        if batch.isEmpty():
            return
        if self.corrections:
            refresh_with_corrections(self.store, [batch], newest=True, stream_epoch=epoch_id, stream_source=self.source)
            return
        status = self.store.status()
        apply_batch(
            self.store,
            batch,
            status.next_run_id,
            stream_epoch=epoch_id,
            stream_source=self.source,
            on_write=self.on_write,
            checkpoint=status.checkpoint.ts_micros,
        )


def start_refresh_stream(
    stream: DataFrame,
    store: ServingStore,
    progress_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    on_write: WriteHook | None = None,
    corrections: bool = False,
) -> StreamingQuery:
    """Start the refresh over ``stream``; progress is kept in ``progress_dir``.

    ``available_now`` processes what has arrived and stops (for scheduled
    runs); otherwise the query triggers every ``processing_time``.
    """
    sink = RefreshBatch(store, progress_dir, on_write, corrections)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", progress_dir)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream_to_end(
    stream: DataFrame, store: ServingStore, progress_dir: str, *, timeout_s: float | None = None, corrections: bool = False
) -> StreamingQuery:
    """Process everything available now and wait for the query to finish.

    After ``timeout_s`` the query is stopped and a TimeoutError raised; the next
    call with the same progress folder goes on from there.
    """
    query = start_refresh_stream(stream, store, progress_dir, available_now=True, corrections=corrections)
    if query.awaitTermination(timeout_s) is False:
        query.stop()
        raise TimeoutError(f"the refresh stream did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"refresh stream failed: {query.exception()}")
    return query
