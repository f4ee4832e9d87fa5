"""Reports on prices and on the regularity of publishers' feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.events import MICROS_PER_HOUR, epoch_micros, timestamp_from_micros
from adpulse.operators.dimensions import lookup_join

#: Quantiles are off by at most 1 / ACCURACY of a group's rows.
ACCURACY = 10_000
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def cost_benchmarks(events: DataFrame, job_posts: DataFrame) -> DataFrame:
    """Per industry and location of the jobs: how many events have a price, and quartiles of it.

    cpc is the cost per click of the events with clicks, cpa the cost per application of those with
    applications; other events and a null cost count for neither. Events of unknown jobs are left out. Quantile
    summaries are formed on both sides of the shuffle, so a group is never gathered, however large it is.
    """
    jobs = job_posts.select("job_id", "industry", "location", F.lit(True).alias("_known"))
    events = lookup_join(events.select("event_id", "job_id", "cost", "clicks", "apply_count"), jobs, "job_id").where("_known")
    prices = {name: F.when(F.col(n) > 0, F.col("cost") / F.col(n)) for name, n in (("cpc", "clicks"), ("cpa", "apply_count"))}
    totals = []
    for name, price in prices.items():
        totals += [F.count(price).alias(f"n_{name}"), F.percentile_approx(price, list(_QUARTILES.values()), ACCURACY).alias(name)]
    found = events.groupBy("industry", "location").agg(*totals)
    columns = [[f"n_{name}", *[F.get(name, F.lit(i)).alias(f"{name}_{q}") for i, q in enumerate(_QUARTILES)]] for name in prices]
    return found.select("industry", "location", *[c for group in columns for c in group])


def publisher_feed_gaps(tracking: DataFrame, publishers: DataFrame) -> DataFrame:
    """Per publisher of either table: last_ts, silent_seconds since then, and its longest gap between two event times.

    silent_seconds run to the latest event of all. Of equally long gaps the earliest is given. Without any time
    all columns but the id and name are null, and with one time those of the gap. A publisher's times are
    compared hour by hour first; only the ends of each hour meet in one task.
    """
    times = tracking.where("publisher_id IS NOT NULL").select("publisher_id", epoch_micros("ts").alias("_us")).distinct()
    hour = F.col("_us") - F.pmod("_us", F.lit(MICROS_PER_HOUR))
    within = Window.partitionBy("publisher_id", "_hour").orderBy("_us")

    def gap(start: str, end: str) -> Column:
        """Orders gaps by length, the earlier of two equal ones first."""
        return F.when(F.col(start).isNotNull(), F.struct((F.col(end) - F.col(start)).alias("length"), (-F.col(start)).alias("start")))

    times = times.withColumn("_hour", hour).withColumn("_before", F.lag("_us").over(within))
    hours = times.groupBy("publisher_id", "_hour").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max(gap("_before", "_us")).alias("_gap"))
    hours = hours.withColumn("_before", F.lag("_last").over(Window.partitionBy("publisher_id").orderBy(F.col("_hour").asc_nulls_first())))
    found = hours.groupBy("publisher_id").agg(F.max("_last").alias("_last"), F.max(F.greatest("_gap", gap("_before", "_first"))).alias("_gap"))

    latest = tracking.agg(F.max(epoch_micros("ts"))).first()[0]
    names = publishers.where("publisher_id IS NOT NULL").select("publisher_id", "publisher_name")
    start, length = -F.col("_gap.start"), F.col("_gap.length")

    def seconds(micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(1_000_000))  # never negative here

    return found.join(names, "publisher_id", "full").select(
        "publisher_id",
        "publisher_name",
        timestamp_from_micros(F.col("_last")).alias("last_ts"),
        seconds(F.lit(latest).cast("long") - F.col("_last")).alias("silent_seconds"),
        timestamp_from_micros(start).alias("gap_start"),
        timestamp_from_micros(start + length).alias("gap_end"),
        seconds(length).alias("gap_seconds"),
    )
