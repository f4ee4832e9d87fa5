-- Greatest ts and row count of the batch after the committed checkpoint.
WITH ck AS (
    SELECT last_ts AS c, run_id FROM etl_runs
    WHERE status = 'committed' AND last_ts IS NOT NULL
    ORDER BY run_id DESC LIMIT 1
),
batch AS (SELECT * FROM tracking WHERE (SELECT count(*) FROM ck) = 0 OR ts > (SELECT c FROM ck))
SELECT max(ts) AS new_checkpoint, CAST(count(*) AS BIGINT) AS batch_rows FROM batch
