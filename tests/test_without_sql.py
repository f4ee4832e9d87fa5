"""Queries without reference SQL, checked against brute-force computations."""

import pytest
from pyspark.sql import functions as F

from adpulse.jobs import streams, summaries
from adpulse.operators.enrich import enrich_events
from adpulse.operators.summaries import campaign_summary, hour_weekday_heatmap
from adpulse.sources.tables import read_named


def _long(df, panel):
    return {(r.key_text, r.measure): r.value for r in df.where(F.col("panel") == panel).collect()}


def test_dashboard_panels_match_separate_computations(spark, sf01):
    tracking = read_named(spark, sf01, "tracking")
    panels = summaries.dashboard_panels(spark, sf01).cache()
    kpi = _long(panels, "kpi_totals")
    totals = tracking.agg(F.sum("impressions").alias("i"), F.sum("clicks").alias("c"), F.sum("cost").alias("s")).first()
    assert kpi[("all", "impressions")] == totals.i
    assert kpi[("all", "clicks")] == totals.c
    assert kpi[("all", "spend")] == pytest.approx(totals.s)
    heat = _long(panels, "hour_weekday_heatmap")
    for r in hour_weekday_heatmap(tracking).collect():
        key = None if r.day_of_week is None or r.hour is None else f"{r.day_of_week}|{r.hour}"
        if key is not None:
            assert heat[(key, "clicks")] == r.clicks
    camp = _long(panels, "campaign_summary")
    for r in campaign_summary(enrich_events(tracking)).collect():
        if r.campaign_id is not None:
            assert camp[(str(r.campaign_id), "avg_cpa")] == pytest.approx(r.avg_cpa)
    trend = panels.where((F.col("panel") == "daily_trend") & (F.col("measure") == "applies"))
    assert trend.agg(F.sum("value")).first()[0] == tracking.agg(F.sum("apply_count")).first()[0]
    panels.unpersist()


def test_stream_summaries_total_every_row(spark, sf01):
    tracking = read_named(spark, sf01, "tracking")
    pubs = {r.publisher_id: r.total_clicks for r in streams.stream_publisher_summary(spark, sf01).collect()}
    expected = {r.publisher_id: r.c for r in tracking.groupBy("publisher_id").agg(F.sum("clicks").alias("c")).collect()}
    assert pubs == expected
    ind = {r.industry: r.applications for r in streams.stream_industry_summary(spark, sf01).collect()}
    expected = {r.industry: r.a for r in tracking.groupBy("industry").agg(F.sum("apply_count").alias("a")).collect()}
    assert ind == expected
    camp = {r.campaign_id: r.total_impressions for r in streams.refresh_stream(spark, sf01).collect()}
    expected = {r.campaign_id: r.i for r in tracking.groupBy("campaign_id").agg(F.sum("impressions").alias("i")).collect()}
    assert camp == expected
