-- Summaries of the three standard batches merged in order from an empty state (industry).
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
    SELECT batch, industry,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(apply_count) AS BIGINT) AS applications,
        avg(quality_score) AS quality
    FROM batched GROUP BY batch, industry
),
totals AS (
    SELECT industry,
        CAST(sum(clicks) AS BIGINT) AS clicks,
        CAST(sum(applications) AS BIGINT) AS applications
    FROM per_batch GROUP BY industry
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY industry ORDER BY batch DESC) AS rn FROM per_batch
    ) WHERE rn = 1
)
SELECT t.industry, t.clicks, t.applications, l.quality
FROM totals t JOIN latest l ON t.industry IS NOT DISTINCT FROM l.industry
