-- Tracking rows with a known publisher, relabelled from the publisher dimension.
SELECT t.event_id, t.ts, t.publisher_id, p.publisher_name, p.traffic_tier AS publisher_traffic,
    p.quality_tier AS publisher_quality, t.bid, t.job_id, t.campaign_id, t.industry, t.location,
    t.impressions, t.clicks, t.apply_count, t.cost, t.quality_score, t.device, t.hour, t.day_of_week
FROM tracking t JOIN publishers p ON t.publisher_id = p.publisher_id
