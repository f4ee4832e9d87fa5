"""Summaries of any date range, from totals stored by day.

A mean over a range can't be formed from daily means, but it can from daily sums and counts. These are stored
for each UTC day and summary key, so a range is answered from a table that grows with days and keys, not with
events. Totals of several loads simply add up.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.summaries import event_date_utc, mean_sources, summarize_sets, unpivot_sets
from adpulse.schemas import SUMMARY_SPECS, SummarySpec


class DailyTotals:
    """Sums and counts by UTC day under ``root/load=<n>``, for the summaries in ``specs``."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[SummarySpec] = SUMMARY_SPECS):
        self.spark = spark
        self.root = root
        self.specs = specs

    def add(self, load: int, enriched: DataFrame) -> None:
        """Store the totals of a load's rows; the same load again replaces them. Rows without a time are left out.

        Rows are written in order of their day, so that a range skips most of the files and row groups.
        """
        parts = {}
        for source in mean_sources(self.specs):
            value = F.col(source).cast("double")
            parts |= {f"total_{source}": F.sum(value), f"count_{source}": F.count(value)}
        rows = enriched.where(F.col("ts").isNotNull()).withColumn("event_date", event_date_utc())
        totals = summarize_sets(rows, self.specs, parts, by=["event_date"], means=False)
        totals.repartitionByRange("event_date").sortWithinPartitions("event_date").write.mode("overwrite").parquet(os.path.join(self.root, f"load={load}"))

    def summarize(self, ranges: dict[str, tuple[dt.date, dt.date]]) -> DataFrame:
        """The summaries of each named range of days, both ends included, in the wide layout with a column ``period``."""
        stored = self.spark.read.parquet(self.root)
        periods = [F.when(F.col("event_date").between(first, last), F.lit(name)) for name, (first, last) in ranges.items()]
        days = stored.where(F.col("event_date").between(min(r[0] for r in ranges.values()), max(r[1] for r in ranges.values())))
        days = days.withColumn("period", F.explode(F.array_compact(F.array(*periods))))
        keys = list(dict.fromkeys(k for spec in self.specs for k in spec.group_keys))
        sums = [F.sum(c).alias(c) for c in stored.columns if c.startswith(("sum_", "fsum_"))]
        means = [(F.sum(f"total_{s}") / F.nullif(F.sum(f"count_{s}"), F.lit(0))).alias(f"avg_{s}") for s in mean_sources(self.specs)]
        return days.groupBy("period", "summary", *keys).agg(*sums, *means)

    def compare(self, first: dt.date, last: dt.date) -> DataFrame:
        """Each figure of the days from ``first`` to ``last`` beside that of as many days before them.

        Columns summary, key_text, measure, value and previous_value; a value is null where its period lacks the key.
        """
        before = (first - (last - first) - dt.timedelta(days=1), first - dt.timedelta(days=1))
        figures = unpivot_sets(self.summarize({"chosen": (first, last), "previous": before}), self.specs, ["period"])
        sides = [F.max(F.when(F.col("period") == p, F.col("value"))).alias(name) for p, name in (("chosen", "value"), ("previous", "previous_value"))]
        return figures.groupBy("summary", "key_text", "measure").agg(*sides)
