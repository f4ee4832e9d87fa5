"""Row-level enrichment: the four ratios and the recomputed event fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adpulse.functions.events import event_cost, hour_utc, iso_weekday_utc
from adpulse.functions.ratios import ratio_columns


def enrich_events(tracking: DataFrame) -> DataFrame:
    """Keep every row and column and append ``ctr, cpc, cpa, roi`` (one projection, no shuffle)."""
    return tracking.withColumns(ratio_columns())


def derive_event_fields(tracking: DataFrame) -> DataFrame:
    """Spend, UTC hour and ISO weekday recomputed from each row's counts and time."""
    return tracking.select(
        "event_id",
        "ts",
        event_cost("clicks", "bid").alias("cost_calc"),
        hour_utc("ts").alias("hour_calc"),
        iso_weekday_utc("ts").alias("day_of_week_calc"),
    )


def with_derived_fields(tracking: DataFrame) -> DataFrame:
    """Set ``cost``, ``hour`` and ``day_of_week`` to the values derived from counts and time (as at ingest)."""
    return tracking.withColumns(
        {"cost": event_cost("clicks", "bid"), "hour": hour_utc("ts"), "day_of_week": iso_weekday_utc("ts")}
    )


__all__ = ["derive_event_fields", "enrich_events", "with_derived_fields"]
