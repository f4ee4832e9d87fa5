-- Traffic per device label, trimmed and lower-cased; missing labels count as 'unknown'.
SELECT coalesce(lower(trim(device)), 'unknown') AS device,
    CAST(count(*) AS BIGINT) AS n_rows,
    CAST(sum(impressions) AS BIGINT) AS impressions,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(apply_count) AS BIGINT) AS applies
FROM tracking
GROUP BY ALL
