"""Column expressions: guarded ratios, spend and UTC calendar fields."""

from adpulse.functions.events import event_cost, iso_weekday_utc, hour_utc, epoch_micros, timestamp_from_micros
from adpulse.functions.ratios import cpa, cpc, ctr, guarded_ratio, ratio_columns, roi

__all__ = [
    "cpa",
    "cpc",
    "ctr",
    "epoch_micros",
    "event_cost",
    "guarded_ratio",
    "hour_utc",
    "iso_weekday_utc",
    "ratio_columns",
    "roi",
    "timestamp_from_micros",
]
