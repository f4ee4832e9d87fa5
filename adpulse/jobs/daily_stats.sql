-- Clicks and applies per stored ISO weekday.
SELECT day_of_week,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(apply_count) AS BIGINT) AS applies
FROM tracking
GROUP BY day_of_week
