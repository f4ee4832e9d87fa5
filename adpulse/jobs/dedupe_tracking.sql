-- One row per event_id: greatest ts, then greatest row left to right, nulls lowest.
SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid, job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost, quality_score, device, hour, day_of_week FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST,
            publisher_traffic DESC NULLS LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST,
            job_id DESC NULLS LAST, campaign_id DESC NULLS LAST, industry DESC NULLS LAST, location DESC NULLS LAST,
            impressions DESC NULLS LAST, clicks DESC NULLS LAST, apply_count DESC NULLS LAST, cost DESC NULLS LAST,
            quality_score DESC NULLS LAST, device DESC NULLS LAST, hour DESC NULLS LAST, day_of_week DESC NULLS LAST
    ) AS rn
    FROM tracking
) WHERE rn = 1
