-- Per (standard batch, campaign) totals including spend.
SELECT CAST(CASE WHEN ts IS NULL OR ts <= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 1
             WHEN ts <= TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN 2 ELSE 3 END AS INTEGER) AS batch, campaign_id,
    CAST(sum(impressions) AS BIGINT) AS total_impressions,
    CAST(sum(clicks) AS BIGINT) AS total_clicks,
    CAST(sum(apply_count) AS BIGINT) AS total_applies,
    sum(cost) AS total_cost
FROM tracking GROUP BY ALL
