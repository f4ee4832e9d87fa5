-- Summaries of the three standard batches merged in order from an empty state (publisher).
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
    SELECT batch, publisher_id, publisher_name,
        CAST(sum(impressions) AS BIGINT) AS total_impressions,
        CAST(sum(clicks) AS BIGINT) AS total_clicks,
        CAST(sum(apply_count) AS BIGINT) AS total_applies,
        avg(quality_score) AS avg_quality_score,
        avg(ctr) AS avg_ctr,
        avg(cpc) AS avg_cpc,
        avg(cpa) AS avg_cpa,
        avg(roi) AS avg_roi
    FROM batched GROUP BY batch, publisher_id, publisher_name
),
totals AS (
    SELECT publisher_id,
        CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
        CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
        CAST(sum(total_applies) AS BIGINT) AS total_applies
    FROM per_batch GROUP BY publisher_id
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY publisher_id ORDER BY batch DESC, publisher_name DESC NULLS LAST) AS rn FROM per_batch
    ) WHERE rn = 1
)
SELECT t.publisher_id, l.publisher_name, t.total_impressions, t.total_clicks, t.total_applies, l.avg_quality_score, l.avg_ctr, l.avg_cpc, l.avg_cpa, l.avg_roi
FROM totals t JOIN latest l ON t.publisher_id IS NOT DISTINCT FROM l.publisher_id
