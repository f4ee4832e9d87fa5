-- Campaign serving table rebuilt from every tracking row as one batch.
WITH enriched AS (
    SELECT *,
        CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
        CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
        CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
        CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
    FROM tracking
)
SELECT campaign_id,
    CAST(sum(impressions) AS BIGINT) AS total_impressions,
    CAST(sum(clicks) AS BIGINT) AS total_clicks,
    CAST(sum(apply_count) AS BIGINT) AS total_applies,
    avg(ctr) AS avg_ctr, avg(cpc) AS avg_cpc, avg(cpa) AS avg_cpa, avg(roi) AS avg_roi
FROM enriched
GROUP BY campaign_id
