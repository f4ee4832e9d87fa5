-- What each run of the history covered: rows after the saved run before it, up to its own checkpoint.
WITH saved AS (
    SELECT run_id, lag(last_ts) OVER (ORDER BY run_id) AS from_ts, last_ts AS to_ts, row_number() OVER (ORDER BY run_id) = 1 AS is_first
    FROM etl_runs WHERE status = 'committed' AND last_ts IS NOT NULL
), totals AS (
    SELECT run_id, count(*) AS n, sum(impressions) AS i, sum(clicks) AS c, sum(apply_count) AS a, sum(cost) AS spend
    FROM saved JOIN tracking ON (is_first AND ts IS NULL) OR (ts <= to_ts AND (is_first OR ts > from_ts))
    GROUP BY run_id
)
SELECT r.run_id, r.status, s.from_ts, s.to_ts, coalesce(t.n, 0)::bigint AS n_rows, coalesce(t.i, 0)::bigint AS total_impressions,
    coalesce(t.c, 0)::bigint AS total_clicks, coalesce(t.a, 0)::bigint AS total_applies, coalesce(t.spend, 0)::double AS total_cost,
    floor((epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000)::bigint AS seconds
FROM etl_runs r LEFT JOIN saved s USING (run_id) LEFT JOIN totals t USING (run_id)
