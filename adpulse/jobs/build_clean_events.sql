-- One row per valid event after both loads, with labels of the dimensions and repaired fields.
WITH stored AS (
WITH loads AS (
    SELECT *, 0 AS load_no FROM tracking
    UNION ALL
    SELECT *, 1 AS load_no FROM tracking_resends
)
SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid, job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost, quality_score, device, hour, day_of_week FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY load_no DESC, ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST,
            publisher_traffic DESC NULLS LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST,
            job_id DESC NULLS LAST, campaign_id DESC NULLS LAST, industry DESC NULLS LAST, location DESC NULLS LAST,
            impressions DESC NULLS LAST, clicks DESC NULLS LAST, apply_count DESC NULLS LAST, cost DESC NULLS LAST,
            quality_score DESC NULLS LAST, device DESC NULLS LAST, hour DESC NULLS LAST, day_of_week DESC NULLS LAST
    ) AS rn
    FROM loads
) WHERE rn = 1
)
SELECT event_id, ts, publisher_id, p.publisher_name, p.traffic_tier AS publisher_traffic, p.quality_tier AS publisher_quality,
    bid, job_id, j.campaign_id, j.industry, j.location, impressions, clicks, apply_count,
    coalesce(cost, CAST(CAST(clicks AS BIGINT) * bid AS DOUBLE)) AS cost, quality_score,
    lower(trim(device, e' \t\n\r\x0b\x0c')) AS device,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) AS INTEGER) AS day_of_week
FROM stored AS s JOIN publishers AS p USING (publisher_id) JOIN job_posts AS j USING (job_id)
WHERE ts IS NOT NULL
