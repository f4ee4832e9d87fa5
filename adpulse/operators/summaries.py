"""The five serving summaries, the hour-by-weekday grid and the long-form bundle.

All summaries are hash aggregations: Spark aggregates partially before the
shuffle, so a hot campaign or publisher is folded to one row per task before
any data moves. Averages are means of per-row ratios (rows with a guarded zero
count), never a ratio of sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.events import epoch_day_utc
from adpulse.functions.labels import normalise_label
from adpulse.functions.ratios import guarded_ratio, roi
from adpulse.operators.enrich import enrich_events
from adpulse.schemas import (
    CAMPAIGN_SUMMARY,
    DAILY_STATS,
    ENRICHED_SCHEMA,
    HOURLY_STATS,
    INDUSTRY_SUMMARY,
    PUBLISHER_SUMMARY,
    SUMMARY_SPECS,
    SummarySpec,
)


#: Column of the wide layout that counts the events behind a row; it adds up like the totals.
N_EVENTS = "sum_events"


def _measures(spec: SummarySpec) -> list[Column]:
    out = [F.sum(F.col(src).cast("long")).alias(name) for name, src in spec.sums]
    out += [F.sum(F.col(src).cast("double")).alias(name) for name, src in spec.float_sums]
    out += [F.avg(F.col(src).cast("double")).alias(name) for name, src in spec.means]
    return out


def _wide_measures(spec: SummarySpec) -> list[tuple[str, str]]:
    """(output name, column of the wide grouping-sets frame) for each measure of ``spec``."""
    return (
        [(name, f"sum_{src}") for name, src in spec.sums]
        + [(name, f"fsum_{src}") for name, src in spec.float_sums]
        + [(name, f"avg_{src}") for name, src in spec.means]
    )


def summarize(enriched: DataFrame, spec: SummarySpec, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate enriched rows by ``spec``'s group keys (plus ``extra_keys`` in front)."""
    keys = list(extra_keys) + list(spec.group_keys)
    return enriched.groupBy(*keys).agg(*_measures(spec)).select(*keys, *spec.columns[len(spec.group_keys):])


def campaign_summary(enriched: DataFrame) -> DataFrame:
    """Per campaign: three totals and the mean of each ratio."""
    return summarize(enriched, CAMPAIGN_SUMMARY)


def publisher_summary(enriched: DataFrame) -> DataFrame:
    """Per (publisher id, stored name): totals, mean quality score and mean ratios."""
    return summarize(enriched, PUBLISHER_SUMMARY)


def industry_summary(enriched: DataFrame) -> DataFrame:
    """Per stored industry label: clicks, applications and mean quality score."""
    return summarize(enriched, INDUSTRY_SUMMARY)


def hourly_stats(enriched: DataFrame) -> DataFrame:
    """Per stored hour of day across all dates."""
    return summarize(enriched, HOURLY_STATS)


def daily_stats(enriched: DataFrame) -> DataFrame:
    """Per stored ISO weekday across all weeks."""
    return summarize(enriched, DAILY_STATS)


def hour_weekday_heatmap(tracking: DataFrame) -> DataFrame:
    """Per (stored weekday, stored hour): impressions, clicks and applies."""
    return tracking.groupBy("day_of_week", "hour").agg(
        F.sum(F.col("impressions").cast("long")).alias("impressions"),
        F.sum(F.col("clicks").cast("long")).alias("clicks"),
        F.sum(F.col("apply_count").cast("long")).alias("applies"),
    )


def _grouping_columns(specs: Iterable[SummarySpec]) -> list[str]:
    cols: list[str] = []
    for spec in specs:
        for k in spec.group_keys:
            if k not in cols:
                cols.append(k)
    return cols


def _grouping_id(spec: SummarySpec, keys: Sequence[str]) -> int:
    """Spark's ``grouping_id()`` of ``spec``'s set: bit set for each key the set leaves out."""
    n = len(keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(keys) if k not in spec.group_keys)


def summarize_sets(
    enriched: DataFrame,
    specs: Sequence[SummarySpec] = SUMMARY_SPECS,
    extra: dict[str, Column] | None = None,
    by: Sequence[str] = (),
    means: bool = True,
) -> DataFrame:
    """All ``specs`` in one scan and one shuffle via GROUPING SETS.

    Returns one wide frame: every group key, every measure, and a ``summary``
    column naming the set a row belongs to. Use :func:`split_sets` to get each
    summary back with its own columns. ``extra`` adds named aggregates computed
    for every set. Each set is split by the columns in ``by``; without ``means``
    only totals are formed.
    """
    keys = _grouping_columns(specs)
    ids = [_grouping_id(spec, keys) for spec in specs]
    if len(set(ids)) != len(ids):
        raise ValueError("two summaries group by the same keys")
    measures: dict[str, Column] = {}
    for spec in specs:
        for name, src in spec.sums:
            measures.setdefault(f"sum_{src}", F.sum(F.col(src).cast("long")))
        for name, src in spec.float_sums:
            measures.setdefault(f"fsum_{src}", F.sum(F.col(src).cast("double")))
        for name, src in spec.means if means else ():
            measures.setdefault(f"avg_{src}", F.avg(F.col(src).cast("double")))
    which = F.lit(None).cast("string")
    for spec, gid in zip(specs, ids):
        which = F.when(F.grouping_id() == F.lit(gid), F.lit(spec.name)).otherwise(which)
    # Columns that every set has come first: they leave the grouping ids as they are.
    grouped = enriched.groupingSets([[*by, *s.group_keys] for s in specs], *by, *keys)
    measures.update(extra or {})
    return grouped.agg(*[c.alias(n) for n, c in measures.items()], which.alias("summary"))


def wide_schema(specs: Sequence[SummarySpec] = SUMMARY_SPECS) -> T.StructType:
    """Schema of :func:`summarize_sets`' output for ``specs``, with the number of events behind each row."""
    source = {f.name: f.dataType for f in ENRICHED_SCHEMA.fields}
    fields = [T.StructField(k, source[k]) for k in _grouping_columns(specs)]
    seen: set[str] = set()
    for spec in specs:
        for name, col in _wide_measures(spec):
            if col not in seen:
                seen.add(col)
                fields.append(T.StructField(col, T.DoubleType() if not col.startswith("sum_") else T.LongType()))
    fields.append(T.StructField(N_EVENTS, T.LongType()))
    fields.append(T.StructField("summary", T.StringType()))
    return T.StructType(fields)


def to_wide(df: DataFrame, spec: SummarySpec, schema: T.StructType | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """A summary in its own columns turned into the wide layout; columns that it lacks are null, those in ``keep`` stay."""
    schema = schema or wide_schema()
    named = {col: name for name, col in _wide_measures(spec)}
    cols = []
    for f in schema.fields:
        if f.name == "summary":
            cols.append(F.lit(spec.name).alias("summary"))
        elif f.name in spec.group_keys or f.name == N_EVENTS and N_EVENTS in df.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name in named:
            cols.append(F.col(named[f.name]).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *keep)


def split_sets(wide: DataFrame, spec: SummarySpec) -> DataFrame:
    """One summary out of :func:`summarize_sets`' output, with its declared columns."""
    cols = [F.col(k) for k in spec.group_keys]
    cols += [F.col(col).alias(name) for name, col in _wide_measures(spec)]
    return wide.where(F.col("summary") == spec.name).select(*cols)


def key_text(spec: SummarySpec) -> Column:
    """The key as text, different for each key of a summary; null only if every part is null.

    Of several parts, the first is an id and the others are names: a null id is
    empty text, and a null name is left out with the ``|`` before it. A summary
    with no keys (a grand total) has the key text ``all``.
    """
    if not spec.group_keys:
        return F.lit("all")
    first, *names = [F.col(k).cast("string") for k in spec.group_keys]
    if not names:
        return first
    text = F.concat(F.coalesce(first, F.lit("")), *[F.coalesce(F.concat(F.lit("|"), name), F.lit("")) for name in names])
    return F.when(F.coalesce(first, *names).isNotNull(), text)


def mean_sources(specs: Sequence[SummarySpec]) -> list[str]:
    """The columns whose means the summaries hold."""
    return list(dict.fromkeys(src for spec in specs for _, src in spec.means))


def unpivot_sets(wide: DataFrame, specs: Sequence[SummarySpec] = SUMMARY_SPECS, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`summarize_sets`' output as rows (*keep, summary, key_text, measure, value), by one projection per row."""
    key_expr = F.lit(None).cast("string")
    entries_expr = F.array().cast("array<struct<measure:string,value:double>>")
    for spec in specs:
        is_set = F.col("summary") == spec.name
        key_expr = F.when(is_set, key_text(spec)).otherwise(key_expr)
        pairs = _wide_measures(spec)
        entries = F.array(
            *[F.struct(F.lit(name).alias("measure"), F.col(col).cast("double").alias("value")) for name, col in pairs]
        )
        entries_expr = F.when(is_set, entries).otherwise(entries_expr)
    return wide.select(
        *keep, F.col("summary"), key_expr.alias("key_text"), F.explode(entries_expr).alias("entry")
    ).select(*keep, "summary", "key_text", F.col("entry.measure").alias("measure"), F.col("entry.value").alias("value"))


def summarize_long(enriched: DataFrame, specs: Sequence[SummarySpec] = SUMMARY_SPECS) -> DataFrame:
    """The summaries unpivoted to ``(summary, key_text, measure, value)`` in one job: one scan and one shuffle."""
    return unpivot_sets(summarize_sets(enriched, specs), specs)


def event_date_utc(ts: str = "ts") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(epoch_day_utc(ts).cast("int"))


def campaign_daily_trend(enriched: DataFrame) -> DataFrame:
    """Per (campaign, UTC day of ``ts``): totals, spend and mean ratios; a null time is its own day."""
    return enriched.groupBy("campaign_id", event_date_utc().alias("event_date")).agg(
        F.sum(F.col("impressions").cast("long")).alias("total_impressions"),
        F.sum(F.col("clicks").cast("long")).alias("total_clicks"),
        F.sum(F.col("apply_count").cast("long")).alias("total_applies"),
        F.sum("cost").alias("total_cost"),
        F.avg("ctr").alias("avg_ctr"),
        F.avg("cpc").alias("avg_cpc"),
        F.avg("cpa").alias("avg_cpa"),
        F.avg("roi").alias("avg_roi"),
    )


def device_mix(tracking: DataFrame) -> DataFrame:
    """Traffic per device label, trimmed and lower-cased; a missing label counts as ``unknown``.

    Rows are first totalled per raw label (a hash aggregation with a partial
    step), so the label is normalised once per distinct raw value, not per row.
    """
    raw = tracking.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("impressions").cast("long")).alias("impressions"),
        F.sum(F.col("clicks").cast("long")).alias("clicks"),
        F.sum(F.col("apply_count").cast("long")).alias("applies"),
    )
    label = F.coalesce(normalise_label("device"), F.lit("unknown"))
    return raw.groupBy(label.alias("device")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("applies").alias("applies"),
    )


def campaign_funnel(tracking: DataFrame) -> DataFrame:
    """Per campaign: funnel totals and traffic-weighted rates (ratios of sums, guarded).

    The serving tables average per-event ratios; these rates weight every
    impression, click and application equally instead: click rate = clicks /
    impressions, apply rate = applications / clicks, cost per application =
    spend / applications, each 0 when its denominator is not positive.
    """
    totals = tracking.groupBy("campaign_id").agg(
        F.sum(F.col("impressions").cast("long")).alias("impressions"),
        F.sum(F.col("clicks").cast("long")).alias("clicks"),
        F.sum(F.col("apply_count").cast("long")).alias("applies"),
        F.sum("cost").alias("spend"),
    )
    return totals.select(
        "*",
        guarded_ratio("clicks", "impressions").alias("click_rate"),
        guarded_ratio("applies", "clicks").alias("apply_rate"),
        guarded_ratio("spend", "applies").alias("cost_per_apply"),
    )


def publisher_ranking_by_campaign(tracking: DataFrame) -> DataFrame:
    """Per campaign and publisher id: totals, mean applications per unit of spend, and the rank by it.

    Equal means share a rank; publishers without a mean come last. Only the aggregated pairs are ranked, so a
    campaign's task holds one row per publisher.
    """
    zero = F.lit(0)
    pairs = tracking.groupBy("campaign_id", "publisher_id").agg(
        F.coalesce(F.sum(F.col("clicks").cast("long")), zero).cast("long").alias("total_clicks"),
        F.coalesce(F.sum(F.col("apply_count").cast("long")), zero).cast("long").alias("total_applies"),
        F.coalesce(F.sum("cost"), zero).cast("double").alias("total_cost"),
        F.avg(roi()).alias("avg_roi"),
    )
    best_first = Window.partitionBy("campaign_id").orderBy(F.desc_nulls_last("avg_roi"))
    return pairs.withColumn("rank", F.rank().over(best_first).cast("long"))
