-- Summaries of the three standard batches merged in order from an empty state (daily).
WITH enriched AS (
    SELECT *,
        CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
        CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
        CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
        CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
    FROM tracking
),
batched AS (
    SELECT *, CASE WHEN ts IS NULL OR ts <= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 1
             WHEN ts <= TIMESTAMPTZ '2025-11-01 00:00:00+00' THEN 2 ELSE 3 END AS batch
    FROM enriched
),
per_batch AS (
    SELECT batch, day_of_week,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(apply_count) AS BIGINT) AS applies
    FROM batched GROUP BY batch, day_of_week
),
totals AS (
    SELECT day_of_week,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(applies) AS BIGINT) AS applies
    FROM per_batch GROUP BY day_of_week
)
SELECT t.day_of_week, t.clicks, t.applies
FROM totals t
