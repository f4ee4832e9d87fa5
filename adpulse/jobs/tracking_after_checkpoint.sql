-- Tracking rows strictly newer than the last committed checkpoint (all rows when none).
WITH ck AS (
    SELECT last_ts AS c, run_id FROM etl_runs
    WHERE status = 'committed' AND last_ts IS NOT NULL
    ORDER BY run_id DESC LIMIT 1
)
SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid, job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost, quality_score, device, hour, day_of_week
FROM tracking
WHERE (SELECT count(*) FROM ck) = 0 OR ts > (SELECT c FROM ck)
