-- Rows whose stored hour, weekday or cost disagree with what time and counts imply.
WITH checks AS (
    SELECT event_id, 'hour' AS field, CAST(hour AS DOUBLE) AS stored_value,
        CAST((epoch_us(ts) // 3600000000) % 24 AS DOUBLE) AS expected_value
    FROM tracking
    UNION ALL
    SELECT event_id, 'day_of_week', CAST(day_of_week AS DOUBLE),
        CAST((epoch_us(ts) // 86400000000 + 3) % 7 + 1 AS DOUBLE)
    FROM tracking
    UNION ALL
    SELECT event_id, 'cost', cost, CAST(CAST(clicks AS BIGINT) * CAST(bid AS BIGINT) AS DOUBLE)
    FROM tracking
)
SELECT * FROM checks
WHERE stored_value IS NOT NULL AND expected_value IS NOT NULL AND stored_value <> expected_value
