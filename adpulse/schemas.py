"""Declared schemas of the tracking source, the enriched log and the serving tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 19 columns of the tracking source, in declared order.
TRACKING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("publisher_id", T.LongType()),
        T.StructField("publisher_name", T.StringType()),
        T.StructField("publisher_traffic", T.StringType()),
        T.StructField("publisher_quality", T.StringType()),
        T.StructField("bid", T.IntegerType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("industry", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("impressions", T.IntegerType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("apply_count", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("quality_score", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
    ]
)
TRACKING_COLUMNS = tuple(f.name for f in TRACKING_SCHEMA.fields)

RATIO_COLUMNS = ("ctr", "cpc", "cpa", "roi")

# The keyless enriched event log: tracking columns followed by the four ratios.
ENRICHED_SCHEMA = T.StructType(
    list(TRACKING_SCHEMA.fields) + [T.StructField(c, T.DoubleType()) for c in RATIO_COLUMNS]
)
ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_SCHEMA.fields)

PUBLISHERS_SCHEMA = T.StructType(
    [
        T.StructField("publisher_id", T.LongType()),
        T.StructField("publisher_name", T.StringType()),
        T.StructField("traffic_tier", T.StringType()),
        T.StructField("quality_tier", T.StringType()),
        T.StructField("bid_lo", T.IntegerType()),
        T.StructField("bid_hi", T.IntegerType()),
    ]
)

JOB_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("industry", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_ts", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class SummarySpec:
    """How one serving table is computed from enriched rows and merged over batches.

    ``group_keys`` group a batch; ``merge_keys`` identify a stored row. Columns in
    ``sums`` are additive on merge; columns in ``means`` (and any group key that is
    not a merge key) are replaced by the newest batch's value; ``float_sums`` are
    additive sums kept as double (spend). ``tie_break`` orders
    several batch rows that share one merge key: the greatest wins.
    """

    name: str
    group_keys: tuple[str, ...]
    sums: tuple[tuple[str, str], ...]
    means: tuple[tuple[str, str], ...] = ()
    merge_keys: tuple[str, ...] | None = None
    tie_break: tuple[str, ...] = field(default=())
    float_sums: tuple[tuple[str, str], ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return self.merge_keys if self.merge_keys is not None else self.group_keys

    @property
    def additive(self) -> tuple[str, ...]:
        return tuple(out for out, _ in self.sums) + tuple(out for out, _ in self.float_sums)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.group_keys + self.additive + tuple(out for out, _ in self.means)

    @property
    def replaced(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys and c not in self.additive)

    def schema(self) -> T.StructType:
        source = {f.name: f.dataType for f in ENRICHED_SCHEMA.fields}
        fields = [T.StructField(k, source[k]) for k in self.group_keys]
        fields += [T.StructField(out, T.LongType()) for out, _ in self.sums]
        fields += [T.StructField(out, T.DoubleType()) for out, _ in self.float_sums]
        fields += [T.StructField(out, T.DoubleType()) for out, _ in self.means]
        return T.StructType(fields)


CAMPAIGN_SUMMARY = SummarySpec(
    name="campaign_summary",
    group_keys=("campaign_id",),
    sums=(
        ("total_impressions", "impressions"),
        ("total_clicks", "clicks"),
        ("total_applies", "apply_count"),
    ),
    means=(("avg_ctr", "ctr"), ("avg_cpc", "cpc"), ("avg_cpa", "cpa"), ("avg_roi", "roi")),
)

PUBLISHER_SUMMARY = SummarySpec(
    name="publisher_summary",
    group_keys=("publisher_id", "publisher_name"),
    merge_keys=("publisher_id",),
    tie_break=("publisher_name",),
    sums=(
        ("total_impressions", "impressions"),
        ("total_clicks", "clicks"),
        ("total_applies", "apply_count"),
    ),
    means=(
        ("avg_quality_score", "quality_score"),
        ("avg_ctr", "ctr"),
        ("avg_cpc", "cpc"),
        ("avg_cpa", "cpa"),
        ("avg_roi", "roi"),
    ),
)

INDUSTRY_SUMMARY = SummarySpec(
    name="industry_summary",
    group_keys=("industry",),
    sums=(("clicks", "clicks"), ("applications", "apply_count")),
    means=(("quality", "quality_score"),),
)

HOURLY_STATS = SummarySpec(
    name="hourly_stats",
    group_keys=("hour",),
    sums=(("impressions", "impressions"), ("clicks", "clicks"), ("applies", "apply_count")),
)

DAILY_STATS = SummarySpec(
    name="daily_stats",
    group_keys=("day_of_week",),
    sums=(("clicks", "clicks"), ("applies", "apply_count")),
)

SUMMARY_SPECS = (CAMPAIGN_SUMMARY, PUBLISHER_SUMMARY, INDUSTRY_SUMMARY, HOURLY_STATS, DAILY_STATS)
SPECS_BY_NAME = {s.name: s for s in SUMMARY_SPECS}
