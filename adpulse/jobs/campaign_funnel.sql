-- Per campaign: funnel totals and traffic-weighted rates (ratios of sums, 0 when the denominator is not positive).
WITH totals AS (
    SELECT campaign_id,
        CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(apply_count) AS BIGINT) AS applies,
        sum(cost) AS spend
    FROM tracking GROUP BY campaign_id
)
SELECT *,
    CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS click_rate,
    CASE WHEN clicks > 0 THEN applies / clicks ELSE 0 END AS apply_rate,
    CASE WHEN applies > 0 THEN spend / applies ELSE 0 END AS cost_per_apply
FROM totals
