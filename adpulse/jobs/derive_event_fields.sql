-- Spend, UTC hour and ISO weekday recomputed from counts and time.
SELECT event_id, ts,
    CAST(CAST(clicks AS BIGINT) * CAST(bid AS BIGINT) AS DOUBLE) AS cost_calc,
    CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER) AS hour_calc,
    CAST((epoch_us(ts) // 86400000000 + 3) % 7 + 1 AS INTEGER) AS day_of_week_calc
FROM tracking
