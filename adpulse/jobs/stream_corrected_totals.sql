-- Campaign totals over one row per event: the latest by ts, ties by the greatest row, nulls lowest.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST,
            publisher_traffic DESC NULLS LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST,
            job_id DESC NULLS LAST, campaign_id DESC NULLS LAST, industry DESC NULLS LAST, location DESC NULLS LAST,
            impressions DESC NULLS LAST, clicks DESC NULLS LAST, apply_count DESC NULLS LAST, cost DESC NULLS LAST,
            quality_score DESC NULLS LAST, device DESC NULLS LAST, hour DESC NULLS LAST, day_of_week DESC NULLS LAST
    ) AS place
    FROM tracking
)
SELECT campaign_id, count(*) AS n_events,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total_impressions,
    CAST(coalesce(sum(clicks), 0) AS BIGINT) AS total_clicks,
    CAST(coalesce(sum(apply_count), 0) AS BIGINT) AS total_applies
FROM ranked WHERE place = 1 GROUP BY campaign_id
