-- The committed checkpoint, its run, and the tracking rows beyond it.
WITH ck AS (
    SELECT last_ts AS c, run_id FROM etl_runs
    WHERE status = 'committed' AND last_ts IS NOT NULL
    ORDER BY run_id DESC LIMIT 1
),
batch AS (SELECT * FROM tracking WHERE (SELECT count(*) FROM ck) = 0 OR ts > (SELECT c FROM ck))
SELECT (SELECT c FROM ck) AS checkpoint, (SELECT run_id FROM ck) AS resumed_after_run,
    CAST(count(*) AS BIGINT) AS batch_rows, max(ts) AS batch_max_ts
FROM batch
