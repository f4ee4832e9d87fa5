"""Small tracking tables built in tests.

The publishers, jobs and events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import TRACKING_SCHEMA

UTC = dt.timezone.utc

# Made-up publishers: id -> (name, traffic tier, quality tier).
PUBLISHERS = {1: ("Quayside Board", "MED", "HIGH"), 2: ("Northlight", "LOW", "MED"), 3: ("Vacancy Herald", "HIGH", "MED")}
# Made-up jobs: id -> (campaign, industry, location).
JOBS = {1: (701, "Forestry", "Tromso"), 2: (702, "Ceramics", "Porto"), 3: (703, "Theatre", "Leeds")}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(
    event_id: str,
    when: str | None,
    publisher_id: int | None,
    job_id: int | None,
    impressions: int | None,
    clicks: int | None,
    apply_count: int | None,
    bid: int | None,
    quality_score: int | None,
    **overrides,
) -> dict:
    t = ts(when) if when else None
    name, traffic, quality = PUBLISHERS.get(publisher_id, (None, None, None))
    campaign, industry, location = JOBS.get(job_id, (None, None, None))
    row = {
        "event_id": event_id,
        "ts": t,
        "publisher_id": publisher_id,
        "publisher_name": name,
        "publisher_traffic": traffic,
        "publisher_quality": quality,
        "bid": bid,
        "job_id": job_id,
        "campaign_id": campaign,
        "industry": industry,
        "location": location,
        "impressions": impressions,
        "clicks": clicks,
        "apply_count": apply_count,
        "cost": float(clicks * bid) if clicks is not None and bid is not None else None,
        "quality_score": quality_score,
        "device": "mobile",
        "hour": t.hour if t else None,
        "day_of_week": t.isoweekday() if t else None,
    }
    row.update(overrides)
    return row


def frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in TRACKING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRACKING_SCHEMA)


# Two refreshes: run 1 sees e1-e3; run 2 also sees e4-e7, of which e6 is tied
# with the checkpoint and e7 is older than it, so neither is processed.
GOLDEN_RUN1 = [
    event("e1", "2024-01-01 09:00:00", 1, 1, 1000, 50, 5, 2, 30),
    event("e2", "2024-01-01 09:30:00", 2, 1, 500, 10, 0, 20, 90),
    event("e3", "2024-01-01 10:00:00", 3, 2, 50, 0, 0, 25, 80),
]
GOLDEN_RUN2 = GOLDEN_RUN1 + [
    event("e4", "2024-01-07 09:15:00", 1, 1, 2000, 40, 8, 4, 40),
    event("e5", "2024-01-07 23:59:59", 2, 3, 0, 0, 0, 10, 85),
    event("e6", "2024-01-01 10:00:00", 1, 2, 800, 8, 1, 1, 25),
    event("e7", "2024-01-01 08:00:00", 3, 2, 100, 5, 1, 20, 88),
]
