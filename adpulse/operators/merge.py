"""Folding batch summaries into running serving tables.

The rule, for any keys: a key only in the state keeps its row; a new key is
inserted; for a matching key each additive column becomes ``old + new`` (a
null side adds nothing) and every other column takes the newest batch's value,
even when that value is null.

It is expressed as one union and one aggregation: each side is tagged with a
sequence number, additive columns are summed and the rest are taken with
``max_by`` over the sequence (plus an optional tie-break). This handles null
keys (one group), several batch rows per key and any number of batches, and
the state only ever travels through one partially aggregated shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.summaries import summarize
from adpulse.schemas import (
    CAMPAIGN_SUMMARY,
    DAILY_STATS,
    HOURLY_STATS,
    INDUSTRY_SUMMARY,
    PUBLISHER_SUMMARY,
    SUMMARY_SPECS,
    SummarySpec,
)

SEQ = "_merge_seq"


def merge_tagged(
    tagged: DataFrame,
    keys: Sequence[str],
    additive: Sequence[str],
    columns: Sequence[str],
    *,
    seq_col: str = SEQ,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Merge rows already tagged with ``seq_col`` (greater = newer) into one row per key.

    Rows without a sequence number only add to the totals and replace nothing.
    Without a tie-break the ordering is the bare sequence number, which keeps
    the aggregation hash-based for numeric columns.
    """
    order = F.col(seq_col)
    if tie_break:
        order = F.when(order.isNotNull(), F.struct(order, *[F.col(c) for c in tie_break]))
    aggs = []
    for c in columns:
        if c in keys:
            continue
        if c in additive:
            aggs.append(F.sum(F.col(c)).alias(c))
        else:
            aggs.append(F.max_by(F.col(c), order).alias(c))
    return tagged.groupBy(*keys).agg(*aggs).select(*columns)


def merge_summary(
    state: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    additive: Sequence[str] = (),
    *,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Apply one batch summary ``delta`` to ``state`` by the additive/replace rule.

    With no ``additive`` columns the merge is a plain overwrite of matching keys.
    Output columns follow ``state``'s order.
    """
    columns = state.columns
    tagged = state.withColumn(SEQ, F.lit(0)).unionByName(delta.select(*columns).withColumn(SEQ, F.lit(1)))
    return merge_tagged(tagged, keys, additive, columns, tie_break=tie_break)


def merge_with_spec(state: DataFrame, delta: DataFrame, spec: SummarySpec) -> DataFrame:
    """Merge using a serving table's keys, additive columns and tie-break."""
    return merge_summary(state, delta, spec.keys, spec.additive, tie_break=spec.tie_break)


def merge_campaign_summary(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Key campaign_id; totals add, the four averages are replaced."""
    return merge_with_spec(state, delta, CAMPAIGN_SUMMARY)


def merge_publisher_summary(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Key publisher_id alone; totals add; name and averages come from the batch row
    with the greatest name (null lowest) when one id carries several names."""
    return merge_with_spec(state, delta, PUBLISHER_SUMMARY)


def merge_industry_summary(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Key industry; clicks and applications add, quality is replaced."""
    return merge_with_spec(state, delta, INDUSTRY_SUMMARY)


def merge_hourly_stats(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Key hour; all measures add."""
    return merge_with_spec(state, delta, HOURLY_STATS)


def merge_daily_stats(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Key day_of_week; both measures add."""
    return merge_with_spec(state, delta, DAILY_STATS)


def fold_batches(enriched: DataFrame, batch: str, spec: SummarySpec, state: DataFrame | None = None) -> DataFrame:
    """Summarise each batch of ``enriched`` and merge them in batch order into ``state``.

    ``batch`` is a column whose greater values are later batches. The result
    equals merging the batch summaries one at a time, but costs one partially
    aggregated pass over the rows and one small aggregation over the summaries.
    """
    per_batch = summarize(enriched, spec, extra_keys=[batch]).withColumn(SEQ, F.col(batch).cast("long")).drop(batch)
    columns = list(spec.columns)
    if state is not None:
        oldest = F.lit(-(2**62)).cast("long")
        per_batch = state.select(*columns).withColumn(SEQ, oldest).unionByName(per_batch)
    return merge_tagged(per_batch, spec.keys, spec.additive, columns, tie_break=spec.tie_break)


def merge_wide_tagged(tagged: DataFrame, columns: Sequence[str], specs: Sequence[SummarySpec] = SUMMARY_SPECS) -> DataFrame:
    """Merge any number of versions of several serving tables, tagged with ``SEQ``, in the wide grouping-sets layout.

    The ``summary`` column names the table of each row. Rows are grouped by the
    table name and every merge key (keys a table does not use are null), so one
    shuffle merges all tables; ``sum_*`` columns add and the rest are replaced,
    with the specs' tie-breaks applied in order.
    """
    keys = ["summary"]
    ties: list[str] = []
    for spec in specs:
        keys += [k for k in spec.keys if k not in keys]
        ties += [t for t in spec.tie_break if t not in ties]
    additive = [c for c in columns if c.startswith("sum_") or c.startswith("fsum_")]
    return merge_tagged(tagged, keys, additive, columns, tie_break=ties)


def merge_wide(state: DataFrame, delta: DataFrame, specs: Sequence[SummarySpec] = SUMMARY_SPECS) -> DataFrame:
    """Merge the batch summaries ``delta`` into ``state``, both in the wide layout."""
    columns = state.columns
    tagged = state.withColumn(SEQ, F.lit(0)).unionByName(delta.select(*columns).withColumn(SEQ, F.lit(1)))
    return merge_wide_tagged(tagged, columns, specs)
