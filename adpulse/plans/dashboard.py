"""Figures behind the KPI dashboards, in one long table.

Panels: grand totals for the gauges, the five serving summaries for the bar
charts, the hour-by-weekday grid for the heatmap and totals per UTC calendar
day for the trend lines. All of them come out of one scan and one shuffle
(grouping sets), as ``(panel, key_text, measure, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.enrich import enrich_events
from adpulse.operators.summaries import event_date_utc, summarize_long
from adpulse.schemas import SUMMARY_SPECS, SummarySpec

_TOTALS = (("impressions", "impressions"), ("clicks", "clicks"), ("applies", "apply_count"))
_RATIOS = (("avg_ctr", "ctr"), ("avg_cpc", "cpc"), ("avg_cpa", "cpa"), ("avg_roi", "roi"))

KPI_TOTALS = SummarySpec(
    name="kpi_totals", group_keys=(), sums=_TOTALS, float_sums=(("spend", "cost"),),
    means=(("avg_quality_score", "quality_score"),) + _RATIOS,
)
DAILY_TREND = SummarySpec(
    name="daily_trend", group_keys=("event_date",), sums=_TOTALS, float_sums=(("spend", "cost"),), means=_RATIOS
)
HEATMAP = SummarySpec(name="hour_weekday_heatmap", group_keys=("day_of_week", "hour"), sums=_TOTALS)

DASHBOARD_SPECS = (KPI_TOTALS,) + SUMMARY_SPECS + (HEATMAP, DAILY_TREND)


def dashboard_panels(tracking: DataFrame) -> DataFrame:
    """All dashboard figures from the tracking rows, as ``(panel, key_text, measure, value)``."""
    enriched = enrich_events(tracking).withColumn("event_date", event_date_utc())
    return summarize_long(enriched, DASHBOARD_SPECS).withColumnRenamed("summary", "panel")
