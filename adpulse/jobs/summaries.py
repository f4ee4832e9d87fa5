"""One-shot summaries over every tracking row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import enrich as E
from adpulse.operators import summaries as S
from adpulse.operators.quality import latest_per_key
from adpulse.operators import fair_rates, markets
from adpulse.plans import forecast
from adpulse.plans.dashboard import dashboard_panels as panels
from adpulse.plans.periods import DailyTotals
from adpulse.session import new_work_dir
from adpulse.sources.tables import read_named


def _tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "tracking")


def campaign_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How is each campaign performing? Totals and mean ratios per campaign."""
    return S.campaign_summary(E.enrich_events(_tracking(spark, base_dir)))


def publisher_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, mean quality and mean ratios per (publisher id, stored name)."""
    return S.publisher_summary(E.enrich_events(_tracking(spark, base_dir)))


def industry_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, applications and mean quality per stored industry label."""
    return S.industry_summary(_tracking(spark, base_dir))


def hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks and applies per stored hour of day."""
    return S.hourly_stats(_tracking(spark, base_dir))


def daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks and applies per stored ISO weekday."""
    return S.daily_stats(_tracking(spark, base_dir))


def hour_weekday_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, clicks and applies per (weekday, hour) cell."""
    return S.hour_weekday_heatmap(_tracking(spark, base_dir))


def summarize_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five summaries in one scan, as (summary, key_text, measure, value)."""
    return S.summarize_long(E.enrich_events(_tracking(spark, base_dir)))


def enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tracking row with its four ratios."""
    return E.enrich_events(_tracking(spark, base_dir))


def derive_event_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, UTC hour and ISO weekday recomputed for every tracking row."""
    return E.derive_event_fields(_tracking(spark, base_dir))


def dashboard_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gauges, bars, heatmap and trend figures for the dashboards, in one scan."""
    return panels(_tracking(spark, base_dir))


def campaign_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign and UTC day: totals, spend and mean ratios, for trend lines."""
    return S.campaign_daily_trend(E.enrich_events(_tracking(spark, base_dir)))


def device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, impressions, clicks and applies per normalised device label."""
    return S.device_mix(_tracking(spark, base_dir))


def campaign_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per campaign: funnel totals and traffic-weighted click, apply and cost-per-apply rates."""
    return S.campaign_funnel(_tracking(spark, base_dir))


def publisher_ranking_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each campaign's budget work best? Publishers ranked by applications per unit of spend."""
    return S.publisher_ranking_by_campaign(_tracking(spark, base_dir))


def compare_periods(spark: SparkSession, base_dir: str, first: dt.date = dt.date(2025, 11, 1), last: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    """How do the summaries of a date range differ from those of the range before it? Answered from stored daily totals."""
    totals = DailyTotals(spark, new_work_dir(spark, "daily-totals"))
    totals.add(1, E.enrich_events(_tracking(spark, base_dir)))
    return totals.compare(first, last)


def cost_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """What do a click and an application usually cost? Quartiles per industry and location."""
    return markets.cost_benchmarks(latest_per_key(_tracking(spark, base_dir)), read_named(spark, base_dir, "job_posts"))


def publisher_feed_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whose event feed is broken? Each publisher's longest silence, and how long it has been silent now."""
    return markets.publisher_feed_gaps(_tracking(spark, base_dir), read_named(spark, base_dir, "publishers"))


def fair_publisher_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which publishers bring clicks, whatever campaigns they were given? Click rates with the campaigns' influence taken out."""
    return fair_rates.fair_publisher_rates(latest_per_key(_tracking(spark, base_dir)))


def forecast_clicks(spark: SparkSession, base_dir: str, until: dt.datetime = dt.datetime(2025, 11, 1, tzinfo=dt.UTC)) -> DataFrame:
    """How many clicks will a placement bring? Learnt from the events up to a time, and predicted for the later ones.

    The model is saved in the shared folder. Without past events that have clicks, the forecast is 0.
    """
    events = latest_per_key(_tracking(spark, base_dir))
    model = f"{new_work_dir(spark, 'click-forecast')}/model"
    later = events.where(F.col("ts") > F.lit(until))
    if forecast.train_click_forecast(events.where(F.col("ts") <= F.lit(until)), model):
        return forecast.forecast_clicks(later, model)
    return later.select("event_id", "clicks", F.lit(0.0).alias("predicted_clicks"))
