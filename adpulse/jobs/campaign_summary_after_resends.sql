-- Campaign summary over the keyed event table after the second load.
WITH loads AS (
    SELECT *, 0 AS load_no FROM tracking
    UNION ALL
    SELECT *, 1 AS load_no FROM tracking_resends
),
keyed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY load_no DESC, ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST,
                publisher_traffic DESC NULLS LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST,
                job_id DESC NULLS LAST, campaign_id DESC NULLS LAST, industry DESC NULLS LAST, location DESC NULLS LAST,
                impressions DESC NULLS LAST, clicks DESC NULLS LAST, apply_count DESC NULLS LAST, cost DESC NULLS LAST,
                quality_score DESC NULLS LAST, device DESC NULLS LAST, hour DESC NULLS LAST, day_of_week DESC NULLS LAST
        ) AS rn
        FROM loads
    ) WHERE rn = 1
),
enriched AS (
    SELECT *,
        CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END AS ctr,
        CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END AS cpc,
        CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END AS cpa,
        CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END AS roi
    FROM keyed
)
SELECT campaign_id,
    CAST(sum(impressions) AS BIGINT) AS total_impressions,
    CAST(sum(clicks) AS BIGINT) AS total_clicks,
    CAST(sum(apply_count) AS BIGINT) AS total_applies,
    avg(ctr) AS avg_ctr, avg(cpc) AS avg_cpc, avg(cpa) AS avg_cpa, avg(roi) AS avg_roi
FROM enriched GROUP BY campaign_id
