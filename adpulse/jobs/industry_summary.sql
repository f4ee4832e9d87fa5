-- Per stored industry label: clicks, applications and mean quality score.
SELECT industry,
    CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(sum(apply_count) AS BIGINT) AS applications,
    avg(quality_score) AS quality
FROM tracking
GROUP BY industry
