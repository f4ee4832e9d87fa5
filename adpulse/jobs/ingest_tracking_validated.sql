-- Tracking rows that pass validation, unchanged.
SELECT event_id, ts, publisher_id, publisher_name, publisher_traffic, publisher_quality, bid, job_id, campaign_id, industry, location, impressions, clicks, apply_count, cost, quality_score, device, hour, day_of_week FROM (
    SELECT t.*,
    CASE WHEN t.ts IS NULL THEN 'null_ts'
         WHEN t.publisher_id IS NULL OR t.publisher_id NOT IN (SELECT publisher_id FROM publishers) THEN 'unknown_publisher'
         WHEN t.job_id IS NULL OR t.job_id NOT IN (SELECT job_id FROM job_posts) THEN 'unknown_job'
    END AS reason
    FROM tracking t
) WHERE reason IS NULL
