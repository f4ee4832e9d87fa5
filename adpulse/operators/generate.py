"""Synthetic tracking rows that follow the source's funnel.

Every random draw is a hash of (seed, row id, draw name), so the same seed
gives the same rows whatever the number of partitions, and all of the work is
column expressions over ``spark.range``. Dimension rows are picked uniformly
by a dense index over their keys and attached with an equi-join (broadcast
when the dimension's size allows).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.events import timestamp_from_micros
from adpulse.operators.dimensions import bounded_broadcast
from adpulse.operators.enrich import with_derived_fields
from adpulse.schemas import TRACKING_COLUMNS

# Impressions per event by the publisher's traffic tier, inclusive bounds;
# any other tier uses DEFAULT_IMPRESSIONS.
IMPRESSIONS_BY_TRAFFIC = {"HIGH": (500, 4000), "MED": (200, 1200)}
DEFAULT_IMPRESSIONS = (50, 400)
# Click rate drawn uniformly in [1 %, 8 %) of impressions; application rate in [3 %, 25 %) of clicks.
CLICK_RATE = (0.01, 0.08)
APPLY_RATE = (0.03, 0.25)
# Mean quality score by the publisher's quality tier (other tiers: DEFAULT_QUALITY_MEAN); sd 8, clamped 0-100.
QUALITY_MEAN = {"HIGH": 85, "MED": 60, "LOW": 30}
DEFAULT_QUALITY_MEAN = 50
QUALITY_SD = 8
MOBILE_SHARE = 0.75

_UNIT = float(2**53)
# Columns derived from the counts and time at ingest.
_DERIVED = ("cost", "hour", "day_of_week")


def uniform(seed: int, draw: str, row_id: str = "id") -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of (seed, row id, draw name)."""
    h = F.xxhash64(F.lit(seed), F.col(row_id), F.lit(draw))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def uniform_int(u: Column, lo: Column, hi: Column) -> Column:
    """An integer uniform in [lo, hi] (inclusive) from a uniform draw ``u``."""
    return (lo + F.floor(u * (hi - lo + F.lit(1)))).cast("int")


def _tier_lookup(tier: Column, table: dict[str, object], default: object) -> Column:
    expr = F.lit(default)
    for name, value in table.items():
        expr = F.when(tier == F.lit(name), F.lit(value)).otherwise(expr)
    return expr


def dense_index(df: DataFrame, key: str) -> DataFrame:
    """``(key, idx)`` where ``idx`` is the 0-based rank of each distinct key.

    Spark sorts the keys with range partitioning; each row's position is its
    partition's offset (from a table of one count per partition, which is all
    that is broadcast) plus its position within the partition. The sorted keys
    are checkpointed first, so both uses see the same partitions.
    """
    keys = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .orderBy(key)
        .select(key, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint()
    )
    counts = keys.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return keys.join(bounded_broadcast(offsets), on="_part").select(
        key, (F.col("_offset") + F.col("_pos") - F.col("_first")).alias("idx")
    )


# Generated rows per task when no partition count is given.
ROWS_PER_PARTITION = 2_000_000


def _partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Enough tasks that none generates more than ``ROWS_PER_PARTITION`` rows, and at least one per core."""
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        cores = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(cores, -(-n_rows // ROWS_PER_PARTITION), 1)


def uuid_text(seed: int, row_id: str = "id") -> Column:
    """UUID-shaped text (version 4 layout) that is distinct for distinct row ids.

    The last group is the row id in hex, so ids stay unique up to 2**48 rows;
    the rest is hashed from the seed and id.
    """
    h = F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), F.col(row_id), F.lit("uuid"))), 16, "0"))
    variant_pick = F.pmod(F.xxhash64(F.lit(seed), F.col(row_id), F.lit("variant")), F.lit(4)) + 1
    variant = F.substring(F.lit("89ab"), variant_pick.cast("int"), 1)
    tail = F.lower(F.lpad(F.hex(F.col(row_id)), 12, "0"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 13, 3)),
        F.concat(variant, F.substring(h, 16, 1), F.substring(h, 1, 2)),
        tail,
    )


def generate_tracking(
    spark: SparkSession,
    publishers: DataFrame,
    job_posts: DataFrame,
    n_rows: int,
    *,
    seed: int,
    start_micros: int,
    step_micros: int = 500_000,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n_rows`` tracking rows, one every ``step_micros`` from ``start_micros``.

    Each row picks a publisher and a job uniformly; labels are copied from
    them; impressions, clicks, applications, bid, quality score and device
    follow the funnel parameters of this module; cost, hour and weekday are
    derived from the counts and time.
    """
    pub_idx = dense_index(publishers, "publisher_id")
    job_idx = dense_index(job_posts, "job_id")
    n_pub = pub_idx.count()
    n_job = job_idx.count()
    if n_pub == 0 or n_job == 0:
        raise ValueError("generating tracking rows needs at least one publisher and one job")

    pubs = publishers.join(pub_idx, on="publisher_id").select(
        F.col("idx").alias("_pub_idx"),
        "publisher_id",
        "publisher_name",
        F.col("traffic_tier").alias("publisher_traffic"),
        F.col("quality_tier").alias("publisher_quality"),
        "bid_lo",
        "bid_hi",
    )
    jobs = job_posts.join(job_idx, on="job_id").select(
        F.col("idx").alias("_job_idx"), "job_id", "campaign_id", "industry", "location"
    )

    ids = spark.range(0, n_rows, 1, num_partitions or _partitions_for(spark, n_rows))
    picks = ids.select(
        "id",
        F.floor(uniform(seed, "publisher") * F.lit(n_pub)).cast("long").alias("_pub_idx"),
        F.floor(uniform(seed, "job") * F.lit(n_job)).cast("long").alias("_job_idx"),
    )
    rows = picks.join(bounded_broadcast(pubs), on="_pub_idx").join(bounded_broadcast(jobs), on="_job_idx")

    traffic = F.col("publisher_traffic")
    imp_lo = _tier_lookup(traffic, {k: v[0] for k, v in IMPRESSIONS_BY_TRAFFIC.items()}, DEFAULT_IMPRESSIONS[0])
    imp_hi = _tier_lookup(traffic, {k: v[1] for k, v in IMPRESSIONS_BY_TRAFFIC.items()}, DEFAULT_IMPRESSIONS[1])
    impressions = uniform_int(uniform(seed, "impressions"), imp_lo, imp_hi)
    click_rate = F.lit(CLICK_RATE[0]) + F.lit(CLICK_RATE[1] - CLICK_RATE[0]) * uniform(seed, "click_rate")
    apply_rate = F.lit(APPLY_RATE[0]) + F.lit(APPLY_RATE[1] - APPLY_RATE[0]) * uniform(seed, "apply_rate")
    mean = _tier_lookup(F.col("publisher_quality"), QUALITY_MEAN, DEFAULT_QUALITY_MEAN)
    normal = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - uniform(seed, "quality_r"))) * F.cos(
        F.lit(2 * math.pi) * uniform(seed, "quality_theta")
    )
    quality = F.greatest(F.lit(0), F.least(F.lit(100), F.floor(mean + F.lit(QUALITY_SD) * normal).cast("int")))

    ts = timestamp_from_micros(F.lit(start_micros) + F.col("id") * F.lit(step_micros))
    staged = rows.select(
        "*",
        ts.alias("ts"),
        impressions.alias("impressions"),
        uniform_int(uniform(seed, "bid"), F.col("bid_lo"), F.col("bid_hi")).alias("bid"),
        click_rate.alias("_click_rate"),
        apply_rate.alias("_apply_rate"),
        quality.alias("quality_score"),
        F.when(uniform(seed, "device") < F.lit(MOBILE_SHARE), F.lit("mobile")).otherwise(F.lit("desktop")).alias("device"),
        uuid_text(seed).alias("event_id"),
    )
    with_clicks = staged.withColumn("clicks", F.floor(F.col("impressions") * F.col("_click_rate")).cast("int"))
    with_applies = with_clicks.withColumn("apply_count", F.floor(F.col("clicks") * F.col("_apply_rate")).cast("int"))
    return with_derived_fields(with_applies.select(*[c for c in TRACKING_COLUMNS if c not in _DERIVED])).select(
        *TRACKING_COLUMNS
    )
