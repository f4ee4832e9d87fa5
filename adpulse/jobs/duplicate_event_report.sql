-- Event ids with more than one row: rows, distinct versions, time range.
WITH versions AS (
    SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid, job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost, quality_score, device, hour, day_of_week, count(*) AS n FROM tracking GROUP BY ALL
)
SELECT event_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
    min(ts) AS min_ts, max(ts) AS max_ts
FROM versions GROUP BY event_id HAVING sum(n) > 1
