"""Comparing event versions that were already counted with those the event table holds now.

A refresh that only takes rows newer than its checkpoint misses late events and counts a re-sent event
twice, or keeps its first version. Setting both versions of each event side by side shows what that costs,
and lets a refresh withdraw what it counted before it adds the new version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ratios import ratio_columns
from adpulse.operators.checkpoint import Checkpoint
from adpulse.operators.summaries import N_EVENTS

# Event counts and the campaign totals they add up to.
TOTALS = {"impressions": "total_impressions", "clicks": "total_clicks", "apply_count": "total_applies"}


def event_versions(counted: DataFrame, loads: Sequence[DataFrame], key: str = "event_id", order: str | None = None) -> DataFrame:
    """One row per event: ``before``, its row in ``counted``, and ``now``, its row after all ``loads``.

    Either is null where the event is missing. Within ``counted`` the row with the greatest ``order`` holds,
    within a load the latest by ``ts`` (ties: greatest row), and a later load replaces an earlier one. All
    sides go through one partially aggregated shuffle.
    """
    columns = loads[0].columns
    rows = counted.select(*columns, (F.col(order) if order else F.lit(0)).cast("long").alias("_load"), F.lit(True).alias("_counted"))
    for i, load in enumerate(loads):
        rows = rows.unionByName(load.select(*columns, F.lit(i).cast("long").alias("_load"), F.lit(False).alias("_counted")))
    row = F.struct("_load", "ts", *[c for c in columns if c not in (key, "ts")])
    best = rows.groupBy(key).agg(F.max(F.when(F.col("_counted"), row)).alias("_before"), F.max(F.when(~F.col("_counted"), row)).alias("_now"))

    def version(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[F.col(key) if c == key else F.col(f"{side}.{c}").alias(c) for c in columns]))

    return best.select(version("_before").alias("before"), version("_now").alias("now"))


def changed_keys(counted: DataFrame, loads: Sequence[DataFrame], key: str = "event_id", order: str | None = None) -> DataFrame:
    """The keys whose row after all ``loads`` may differ from the one in ``counted``, told by hashes of the rows.

    Rules are those of :func:`event_versions`, but only a key, its time and a hash of each row are shuffled. Rows
    of one load that tie in time count as a change unless all are equal; the exact comparison follows on whole rows.
    """
    columns = loads[0].columns

    def hashed(rows: DataFrame, load: Column, is_counted: bool) -> DataFrame:
        return rows.select(key, load.cast("long").alias("_load"), "ts", F.xxhash64(*[c for c in columns if c != key]).alias("_hash"), F.lit(is_counted).alias("_counted"))

    rows = hashed(counted, F.col(order) if order else F.lit(0), True)
    for i, load in enumerate(loads):
        rows = rows.unionByName(hashed(load, F.lit(i), False))
    version, reverse = F.struct("_load", "ts", "_hash"), F.struct("_load", "ts", F.bitwise_not("_hash").alias("_hash"))
    best = rows.groupBy(key).agg(
        F.max(F.when(F.col("_counted"), F.struct("_load", "_hash"))).alias("_before"),
        F.max(F.when(~F.col("_counted"), version)).alias("_now"),
        F.max(F.when(~F.col("_counted"), reverse)).alias("_tied"),
    )
    same = (F.col("_before._hash") == F.col("_now._hash")) & (F.col("_now._hash") == F.bitwise_not("_tied._hash"))
    return best.where(F.col("_now").isNotNull() & ~F.coalesce(same, F.lit(False))).select(key)


def _count(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long"))


def reconcile_served(versions: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Per campaign: totals that two refreshes served, totals of the events as they are now, and why they differ.

    The first refresh took ``before``; the second takes the events whose present time is after the checkpoint.
    ``missed_events`` were in neither, ``repeated_events`` in both, and ``stale_events`` only in the first,
    with a row that has changed since.
    """
    second = F.coalesce(F.col("now.ts") > checkpoint.literal(), F.lit(False)) if checkpoint.exists else F.lit(True)
    first = F.col("before").isNotNull()
    flags = {
        "missed_events": ~first & ~second,
        "repeated_events": first & second,
        "stale_events": first & ~second & ~F.col("before").eqNullSafe(F.col("now")),
    }
    zero = F.lit(0).cast("long")
    names = {m: t.removeprefix("total_") for m, t in TOTALS.items()}
    present = F.struct(
        F.col("now.campaign_id").alias("campaign_id"),
        *[F.when(second, _count(f"now.{m}")).otherwise(zero).alias(f"served_{t}") for m, t in names.items()],
        *[_count(f"now.{m}").alias(f"source_{t}") for m, t in names.items()],
        *[flag.cast("long").alias(name) for name, flag in flags.items()],
    )
    past = F.struct(
        F.col("before.campaign_id").alias("campaign_id"),
        *[_count(f"before.{m}").alias(f"served_{t}") for m, t in names.items()],
        *[zero.alias(f"source_{t}") for t in names.values()],
        *[zero.alias(name) for name in flags],
    )
    rows = versions.select(F.inline(F.array_compact(F.array(present, F.when(first, past)))))
    return rows.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in rows.columns if c != "campaign_id"])


def changed_versions(versions: DataFrame, newest: bool = False) -> DataFrame:
    """Events that are new or differ from the version counted: the present row, and ``replaced``, the old one or null.

    An event that the loads no longer hold stays counted. With ``newest``, a version that was counted gives way
    only to a later one by ``ts`` (ties: the greater row), not to whatever was loaded last.
    """
    now = F.greatest("before", "now") if newest else F.col("now")  # rows start with the key and ts
    changed = versions.where(F.col("now").isNotNull()).withColumn("now", now).where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select("now.*", F.col("before").alias("replaced"))


def campaign_changes(changed: DataFrame) -> DataFrame:
    """What ``changed`` adds to the running campaign summary: old versions are withdrawn from the totals, new ones added.

    One row per campaign with a change: totals, which may be negative, the number of events, and the means of the
    added rows. ``replaces`` tells whether there are any, so that these means take the place of the present ones.
    """
    ratios = ratio_columns()
    means = [f"avg_{name}" for name in ratios]
    added = changed.select("campaign_id", *[_count(m).alias(t) for m, t in TOTALS.items()], *[r.alias(m) for r, m in zip(ratios.values(), means, strict=True)], F.lit(1).cast("long").alias(N_EVENTS))
    withdrawn = changed.where(F.col("replaced").isNotNull()).select(
        F.col("replaced.campaign_id").alias("campaign_id"),
        *[(-_count(f"replaced.{m}")).alias(t) for m, t in TOTALS.items()],
        *[F.lit(None).cast("double").alias(m) for m in means],
        F.lit(-1).cast("long").alias(N_EVENTS),
    )
    sums = [F.sum(c).alias(c) for c in (*TOTALS.values(), N_EVENTS)]
    replaces = F.max(F.col(N_EVENTS) > 0).alias("replaces")
    return added.unionByName(withdrawn).groupBy("campaign_id").agg(*sums, *[F.avg(m).alias(m) for m in means], replaces)
