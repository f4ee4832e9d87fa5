-- Each publisher's last event and the earliest of its longest gaps between two event times.
WITH times AS (
    SELECT DISTINCT publisher_id, ts FROM tracking WHERE publisher_id IS NOT NULL AND ts IS NOT NULL
),
gaps AS (
    SELECT publisher_id, lag(ts) OVER (PARTITION BY publisher_id ORDER BY ts) AS gap_start, ts AS gap_end FROM times
),
longest AS (
    SELECT * FROM gaps WHERE gap_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY publisher_id ORDER BY epoch_us(gap_end) - epoch_us(gap_start) DESC, gap_start) = 1
),
seen AS (
    SELECT publisher_id, max(ts) AS last_ts FROM tracking WHERE publisher_id IS NOT NULL GROUP BY publisher_id
)
SELECT publisher_id, publisher_name, last_ts,
    (SELECT max(epoch_us(ts)) FROM tracking) // 1000000 - epoch_us(last_ts) // 1000000
        - CASE WHEN (SELECT max(epoch_us(ts)) FROM tracking) % 1000000 < epoch_us(last_ts) % 1000000 THEN 1 ELSE 0 END AS silent_seconds,
    gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (SELECT publisher_id, publisher_name FROM publishers) FULL JOIN seen USING (publisher_id) LEFT JOIN longest USING (publisher_id)
