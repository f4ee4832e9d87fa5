"""Lookups of tracking rows against the publisher and job dimensions.

A dimension is broadcast only after its row count is checked against a bound;
above it the lookup is a shuffle join in which keys holding many fact rows (a
hot job or publisher) are salted over several tasks. Reports that only need
counts per id aggregate the facts first, so the join sees one row per id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
# A join key with at least this many fact rows is hot: its rows are spread over
# one salt value per HOT_KEY_MIN_ROWS rows.
HOT_KEY_MIN_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows."""
    return dim.count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim`` unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    hot_min_rows: int = HOT_KEY_MIN_ROWS,
    salt_source: str = "event_id",
) -> DataFrame:
    """``facts LEFT JOIN dim USING (key)`` for a dimension with unique keys.

    A dimension of at most ``max_rows`` rows is broadcast. A larger one is
    joined by shuffle, and keys holding at least ``hot_min_rows`` fact rows
    (found by one pre-aggregated count per key) are salted: a hot key with
    ``n`` rows is spread over ``ceil(n / hot_min_rows)`` salt values by a hash
    of ``salt_source``, and only its dimension row is copied once per value. So
    no task holds more than about ``hot_min_rows`` rows of one key, however
    large the key grows, and the facts are read once by the join. Rows with a
    null key match nothing, so each gets a salt of its own and they spread over
    all tasks.
    """
    if fits_broadcast(dim, max_rows):
        return facts.join(F.broadcast(dim), on=key, how="left")
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    buckets = F.ceil(F.col("_n") / F.lit(hot_min_rows)).cast("int")
    # Checkpointed so that the size check and the join share one count of the facts.
    hot = counts.where(F.col("_n") >= F.lit(hot_min_rows)).select(key, buckets.alias("_buckets")).checkpoint()
    hot = bounded_broadcast(hot, max_rows)
    by_source = F.xxhash64(F.col(salt_source))
    salt = (
        F.when(F.col(key).isNull(), by_source)
        .when(F.col("_buckets").isNotNull(), F.pmod(by_source, F.col("_buckets").cast("long")))
        .otherwise(F.lit(0))
    )
    salted_facts = facts.join(hot, on=key, how="left").withColumn("_salt", salt.cast("long")).drop("_buckets")
    spread = F.when(
        F.col("_buckets").isNotNull(), F.sequence(F.lit(0), F.col("_buckets") - F.lit(1))
    ).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(hot, on=key, how="left").select("*", F.explode(spread).alias("_salt")).drop("_buckets")
    return salted_facts.join(salted_dim, on=[key, "_salt"], how="left").drop("_salt")


HIT = "_dim_hit"


class Lookup(NamedTuple):
    """Rows that found their dimension row (with its labels) and rows that did not.

    ``joined`` holds every row once, relabelled where matched, with the
    boolean column ``HIT``; ``matched`` and ``unmatched`` are its two parts.
    """

    matched: DataFrame
    unmatched: DataFrame
    joined: DataFrame


def _lookup(facts: DataFrame, dim: DataFrame, key: str, replaced: dict[str, str], max_rows: int) -> Lookup:
    labels = [F.col(src).alias(f"_dim_{dst}") for dst, src in replaced.items()]
    right = dim.select(F.col(key), *labels, F.lit(True).alias(HIT))
    joined = lookup_join(facts, right, key, max_rows=max_rows)
    hit = F.coalesce(F.col(HIT), F.lit(False))
    relabelled = [
        F.when(hit, F.col(f"_dim_{c}")).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
        for c in facts.columns
    ]
    both = joined.select(*relabelled, hit.alias(HIT))
    matched = both.where(F.col(HIT)).drop(HIT)
    unmatched = both.where(~F.col(HIT)).drop(HIT)
    return Lookup(matched, unmatched, both)


def attach_publisher(facts: DataFrame, publishers: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> Lookup:
    """Replace the copied publisher labels with the dimension's name and tiers.

    Rows whose ``publisher_id`` is null or unknown go to ``unmatched``.
    """
    replaced = {
        "publisher_name": "publisher_name",
        "publisher_traffic": "traffic_tier",
        "publisher_quality": "quality_tier",
    }
    return _lookup(facts, publishers, "publisher_id", replaced, max_rows)


def attach_job(facts: DataFrame, job_posts: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> Lookup:
    """Replace the copied campaign, industry and location with the job dimension's values."""
    replaced = {"campaign_id": "campaign_id", "industry": "industry", "location": "location"}
    return _lookup(facts, job_posts, "job_id", replaced, max_rows)


def unknown_dimension_report(tracking: DataFrame, publishers: DataFrame, job_posts: DataFrame) -> DataFrame:
    """Per (dimension, id): tracking rows whose non-null id the dimension lacks.

    One scan counts rows per publisher id and per job id (grouping sets,
    aggregated before the shuffle); both lookups then run on those counts, one
    row per distinct id, in a single pipeline. Left joins with a marker are
    used rather than anti-joins, which Catalyst would push below the
    aggregation onto every event row.
    """
    counts = tracking.groupingSets([["publisher_id"], ["job_id"]], "publisher_id", "job_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_set")
    )
    # grouping_id() is 1 for the publisher_id set (job_id left out) and 2 for the job_id set.
    is_pub = F.col("_set") == F.lit(1)
    is_job = F.col("_set") == F.lit(2)
    pubs = bounded_broadcast(publishers.select("publisher_id", F.lit(True).alias("_pub_known")))
    jobs = bounded_broadcast(job_posts.select("job_id", F.lit(True).alias("_job_known")))
    checked = counts.join(pubs, on="publisher_id", how="left").join(jobs, on="job_id", how="left")
    missing = checked.where(
        (is_pub & F.col("publisher_id").isNotNull() & F.col("_pub_known").isNull())
        | (is_job & F.col("job_id").isNotNull() & F.col("_job_known").isNull())
    )
    return missing.select(
        F.when(is_pub, F.lit("publisher")).otherwise(F.lit("job")).alias("dimension"),
        F.when(is_pub, F.col("publisher_id")).otherwise(F.col("job_id")).alias("id"),
        "n_rows",
    )


def publisher_name_conflicts(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Publisher ids stored under two or more distinct names, with the dimension's name.

    Counting per (id, name) first keeps a hot publisher to one row per task
    before the shuffle; the names list holds only distinct names.
    """
    pairs = tracking.groupBy("publisher_id", "publisher_name").agg(F.count(F.lit(1)).alias("n"))
    per_id = pairs.groupBy("publisher_id").agg(
        F.array_sort(F.collect_list("publisher_name")).alias("names"),
        F.sum("n").alias("n_rows"),
    )
    conflicts = per_id.where(F.size("names") >= 2)
    dims = publishers.select("publisher_id", F.col("publisher_name").alias("dimension_name"))
    return conflicts.join(bounded_broadcast(dims), on="publisher_id", how="left").select(
        "publisher_id", "dimension_name", "names", "n_rows"
    )


__all__ = [
    "BROADCAST_MAX_ROWS",
    "Lookup",
    "attach_job",
    "attach_publisher",
    "bounded_broadcast",
    "publisher_name_conflicts",
    "unknown_dimension_report",
]
