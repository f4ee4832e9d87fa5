-- Tracking rows per publisher or job id that the dimensions lack.
SELECT 'publisher' AS dimension, publisher_id AS id, CAST(count(*) AS BIGINT) AS n_rows
FROM tracking WHERE publisher_id IS NOT NULL AND publisher_id NOT IN (SELECT publisher_id FROM publishers)
GROUP BY publisher_id
UNION ALL
SELECT 'job', job_id, CAST(count(*) AS BIGINT)
FROM tracking WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM job_posts)
GROUP BY job_id
