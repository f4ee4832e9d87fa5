"""Price quartiles against plain sorting, and stored totals for date ranges."""

import datetime as dt

import pytest
from adpulse.operators.enrich import enrich_events
from adpulse.plans.periods import DailyTotals
from adpulse.session import new_work_dir

from tests.builders import event, frame


def test_daily_totals_of_several_loads_add_up(spark):
    # Made-up events, of which one is loaded again with its load and one has no time.
    days = [event(str(d), f"2024-01-0{d} 23:59:59", 1, 1, 100 * d, 10, d, 2, 30 + d) for d in range(1, 7)]
    totals = DailyTotals(spark, new_work_dir(spark, "test-daily"))
    totals.add(1, enrich_events(frame(spark, days[:4])))
    totals.add(2, enrich_events(frame(spark, [days[0]])))
    totals.add(2, enrich_events(frame(spark, [*days[4:], dict(days[0], ts=None)])))
    found = {(r.summary, r.key_text, r.measure): (r.value, r.previous_value) for r in totals.compare(dt.date(2024, 1, 4), dt.date(2024, 1, 6)).collect()}
    assert found["campaign_summary", "701", "total_impressions"] == (1500, 600)
    assert found["campaign_summary", "701", "avg_ctr"] == pytest.approx(((10 / 400 + 10 / 500 + 10 / 600) / 3, (10 / 100 + 10 / 200 + 10 / 300) / 3))
    assert found["industry_summary", "Forestry", "quality"] == (35, 32)
    assert found["daily_stats", "4", "clicks"] == (10, None)
