"""What each refresh in a run history covered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import epoch_micros, timestamp_from_micros
from adpulse.operators.checkpoint import COMMITTED


def segment(value: Column, cuts: Sequence[int]) -> Column:
    """How many of the ascending ``cuts`` are less than ``value``, by binary search; 0 for null."""
    if not cuts:
        return F.lit(0)
    sorted_cuts = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>")  # becomes one constant
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(sorted_cuts, at + step - 1) < value, at + step).otherwise(at))


def run_ledger(runs: DataFrame, tracking: DataFrame) -> DataFrame:
    """One row per run: the range of ``ts`` it took, its rows, totals and spend, and how long it ran.

    A saved run (committed, with a checkpoint) took the rows after the saved run before it, up to its own
    checkpoint; the first one also took rows without a time. Other runs have no range and count nothing.
    If a checkpoint moved back, a row counts for each run that covers it.

    All checkpoints together cut time into segments. Events are added up by segment, in one pass and whatever
    the number of runs, and each run adds up the segments it covers: just one, unless a checkpoint moved back.
    The history itself, a short row per run, is put in order in one task.
    """
    saved = runs.where((F.col("status") == COMMITTED) & F.col("last_ts").isNotNull())
    saved = saved.select("run_id", F.lag("last_ts").over(Window.orderBy("run_id")).alias("from_ts"), F.col("last_ts").alias("to_ts"))
    measures = {"impressions": "total_impressions", "clicks": "total_clicks", "apply_count": "total_applies", "cost": "total_cost"}
    cuts = saved.agg(F.sort_array(F.collect_set(epoch_micros("to_ts")))).first()[0]

    covered = tracking.where(F.col("ts").isNull() | (F.col("ts") <= timestamp_from_micros(cuts[-1]))) if cuts else tracking.limit(0)
    names = {"n_rows": F.count("*")} | {t: F.sum(F.col(m).cast("double" if m == "cost" else "long")) for m, t in measures.items()}
    segments = covered.groupBy(segment(epoch_micros("ts"), cuts).alias("_segment")).agg(*[total.alias(name) for name, total in names.items()])
    # The first saved run starts with segment 0, which also holds the rows without a time.
    start = F.when(F.col("from_ts").isNull(), 0).otherwise(segment(epoch_micros("from_ts"), cuts) + 1)
    ranges = saved.select("run_id", start.alias("_from"), segment(epoch_micros("to_ts"), cuts).alias("_to")).where("_from <= _to")
    taken = ranges.select("run_id", F.explode(F.sequence("_from", "_to")).alias("_segment")).join(segments, "_segment")
    totals = taken.groupBy("run_id").agg(*[F.sum(name).alias(name) for name in names])

    took = epoch_micros("finished_at") - epoch_micros("started_at")
    seconds = F.expr("(_took - pmod(_took, 1000000L)) div 1000000L").alias("seconds")
    rows = runs.withColumn("_took", took).join(saved, "run_id", "left").join(totals, "run_id", "left")
    return rows.select("run_id", "status", "from_ts", "to_ts", *[F.coalesce(c, F.lit(0).cast(totals.schema[c].dataType)).alias(c) for c in names], seconds)
