-- Rows of the second load at or before the committed checkpoint, or without a time.
WITH ck AS (
    SELECT last_ts AS c, run_id FROM etl_runs
    WHERE status = 'committed' AND last_ts IS NOT NULL
    ORDER BY run_id DESC LIMIT 1
)
SELECT event_id, ts,
    CASE WHEN ts IS NULL THEN 'null_ts' WHEN ts = (SELECT c FROM ck) THEN 'at_checkpoint' ELSE 'before_checkpoint' END AS reason,
    CAST(floor((epoch_us((SELECT c FROM ck)) - epoch_us(ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM tracking_resends
WHERE ts IS NULL OR ts <= (SELECT c FROM ck)
