-- Impressions, clicks and applies per (stored weekday, stored hour) cell.
SELECT day_of_week, hour,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(apply_count) AS BIGINT) AS applies
FROM tracking
GROUP BY day_of_week, hour
