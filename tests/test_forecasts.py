"""Fair click rates against the sums that they must reproduce, and click forecasts against a plain average."""

import math

import pytest
from pyspark.sql import functions as F
from adpulse.plans.forecast import forecast_clicks, train_click_forecast
from adpulse.session import new_work_dir

from tests.builders import event, frame


def _placed(spark, cells):
    """Made-up events of (publisher, campaign, impressions, clicks)."""
    rows = [event(f"e{i}", "2024-01-01 09:00:00", p, 1, n, clicks, 0, 2, 30, campaign_id=c) for i, (p, c, n, clicks) in enumerate(cells)]
    return frame(spark, rows)


def test_forecast_takes_unseen_and_null_placements(spark):
    path = f"{new_work_dir(spark, 'forecast-test')}/model"
    assert not train_click_forecast(_placed(spark, [(1, 10, 100, None)]), path)
    assert train_click_forecast(_placed(spark, [(p, 10, 100, 10 * p) for p in (1, 2, 3)] * 20), path)
    later = _placed(spark, [(1, 10, 100, 5), (99, None, None, None)])
    blank = later.select("event_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in later.schema.fields[1:]])
    found = [r.predicted_clicks for r in forecast_clicks(later.union(blank), path).collect()]
    assert len(found) == 4 and all(x is not None and math.isfinite(x) and x >= 0 for x in found)
    changed = later.withColumns({c: F.lit(7).cast(later.schema[c].dataType) for c in ("impressions", "clicks", "apply_count", "cost", "quality_score")})
    assert [r.predicted_clicks for r in forecast_clicks(changed, path).collect()] == found[:2]
