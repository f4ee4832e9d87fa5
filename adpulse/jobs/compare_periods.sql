-- The five summaries of November 2025 beside those of the 30 days before it.
WITH enriched AS (
    SELECT *,
        CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
        CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
        CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
        CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi,
        ts >= '2025-11-01' AS chosen
    FROM tracking WHERE ts >= '2025-10-02' AND ts < '2025-12-01'
),
campaign AS (
    SELECT 'campaign_summary' AS summary, chosen, CAST(campaign_id AS VARCHAR) AS key_text,
        CAST(sum(impressions) AS DOUBLE) AS total_impressions, CAST(sum(clicks) AS DOUBLE) AS total_clicks,
        CAST(sum(apply_count) AS DOUBLE) AS total_applies,
        avg(ctr) AS avg_ctr, avg(cpc) AS avg_cpc, avg(cpa) AS avg_cpa, avg(roi) AS avg_roi
    FROM enriched GROUP BY chosen, campaign_id
),
publisher AS (
    SELECT 'publisher_summary' AS summary, chosen, CASE WHEN publisher_id IS NOT NULL OR publisher_name IS NOT NULL
            THEN coalesce(CAST(publisher_id AS VARCHAR), '') || coalesce('|' || publisher_name, '') END AS key_text,
        CAST(sum(impressions) AS DOUBLE) AS total_impressions, CAST(sum(clicks) AS DOUBLE) AS total_clicks,
        CAST(sum(apply_count) AS DOUBLE) AS total_applies, avg(quality_score) AS avg_quality_score,
        avg(ctr) AS avg_ctr, avg(cpc) AS avg_cpc, avg(cpa) AS avg_cpa, avg(roi) AS avg_roi
    FROM enriched GROUP BY chosen, publisher_id, publisher_name
),
industry AS (
    SELECT 'industry_summary' AS summary, chosen, industry AS key_text,
        CAST(sum(clicks) AS DOUBLE) AS clicks, CAST(sum(apply_count) AS DOUBLE) AS applications,
        avg(quality_score) AS quality
    FROM enriched GROUP BY chosen, industry
),
hourly AS (
    SELECT 'hourly_stats' AS summary, chosen, CAST(hour AS VARCHAR) AS key_text,
        CAST(sum(impressions) AS DOUBLE) AS impressions, CAST(sum(clicks) AS DOUBLE) AS clicks,
        CAST(sum(apply_count) AS DOUBLE) AS applies
    FROM enriched GROUP BY chosen, hour
),
daily AS (
    SELECT 'daily_stats' AS summary, chosen, CAST(day_of_week AS VARCHAR) AS key_text,
        CAST(sum(clicks) AS DOUBLE) AS clicks, CAST(sum(apply_count) AS DOUBLE) AS applies
    FROM enriched GROUP BY chosen, day_of_week
),
figures AS (
SELECT chosen, summary, key_text, measure, value FROM campaign UNPIVOT INCLUDE NULLS (value FOR measure IN (total_impressions, total_clicks, total_applies, avg_ctr, avg_cpc, avg_cpa, avg_roi))
UNION ALL
SELECT chosen, summary, key_text, measure, value FROM publisher UNPIVOT INCLUDE NULLS (value FOR measure IN (total_impressions, total_clicks, total_applies, avg_quality_score, avg_ctr, avg_cpc, avg_cpa, avg_roi))
UNION ALL
SELECT chosen, summary, key_text, measure, value FROM industry UNPIVOT INCLUDE NULLS (value FOR measure IN (clicks, applications, quality))
UNION ALL
SELECT chosen, summary, key_text, measure, value FROM hourly UNPIVOT INCLUDE NULLS (value FOR measure IN (impressions, clicks, applies))
UNION ALL
SELECT chosen, summary, key_text, measure, value FROM daily UNPIVOT INCLUDE NULLS (value FOR measure IN (clicks, applies))
)
SELECT summary, key_text, measure, max(value) FILTER (chosen) AS value, max(value) FILTER (NOT chosen) AS previous_value
FROM figures GROUP BY summary, key_text, measure
