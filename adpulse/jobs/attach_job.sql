-- Tracking rows with a known job, with campaign, industry and location from the job dimension.
SELECT t.event_id, t.ts, t.publisher_id, t.publisher_name, t.publisher_traffic, t.publisher_quality, t.bid,
    t.job_id, j.campaign_id, j.industry, j.location,
    t.impressions, t.clicks, t.apply_count, t.cost, t.quality_score, t.device, t.hour, t.day_of_week
FROM tracking t JOIN job_posts j ON t.job_id = j.job_id
