-- Null count per tracking column, and the total row count.
SELECT 'event_id' AS column_name, CAST(count(*) - count(event_id) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'ts' AS column_name, CAST(count(*) - count(ts) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'publisher_id' AS column_name, CAST(count(*) - count(publisher_id) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'publisher_name' AS column_name, CAST(count(*) - count(publisher_name) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'publisher_traffic' AS column_name, CAST(count(*) - count(publisher_traffic) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'publisher_quality' AS column_name, CAST(count(*) - count(publisher_quality) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'bid' AS column_name, CAST(count(*) - count(bid) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'job_id' AS column_name, CAST(count(*) - count(job_id) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'campaign_id' AS column_name, CAST(count(*) - count(campaign_id) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'industry' AS column_name, CAST(count(*) - count(industry) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'location' AS column_name, CAST(count(*) - count(location) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'impressions' AS column_name, CAST(count(*) - count(impressions) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'clicks' AS column_name, CAST(count(*) - count(clicks) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'apply_count' AS column_name, CAST(count(*) - count(apply_count) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'cost' AS column_name, CAST(count(*) - count(cost) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'quality_score' AS column_name, CAST(count(*) - count(quality_score) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'device' AS column_name, CAST(count(*) - count(device) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'hour' AS column_name, CAST(count(*) - count(hour) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
UNION ALL
SELECT 'day_of_week' AS column_name, CAST(count(*) - count(day_of_week) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM tracking
