-- The stored campaign summary after withdrawing replaced event versions and adding the present ones.
WITH checkpoint AS (
    SELECT max_by(last_ts, run_id) AS c FROM etl_runs WHERE status = 'committed' AND last_ts IS NOT NULL
), counted AS (
    SELECT * EXCLUDE (n) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
            ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST, publisher_traffic DESC NULLS
            LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST, job_id DESC NULLS LAST, campaign_id DESC NULLS
            LAST, industry DESC NULLS LAST, location DESC NULLS LAST, impressions DESC NULLS LAST, clicks DESC NULLS LAST,
            apply_count DESC NULLS LAST, cost DESC NULLS LAST, quality_score DESC NULLS LAST, device DESC NULLS LAST, hour
            DESC NULLS LAST, day_of_week DESC NULLS LAST) AS n
        FROM tracking WHERE (SELECT c FROM checkpoint) IS NOT NULL AND (ts IS NULL OR ts <= (SELECT c FROM checkpoint))
    ) WHERE n = 1
), present AS (
    SELECT * EXCLUDE (n, load_no) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY
            load_no DESC, ts DESC NULLS LAST, publisher_id DESC NULLS LAST, publisher_name DESC NULLS LAST,
            publisher_traffic DESC NULLS LAST, publisher_quality DESC NULLS LAST, bid DESC NULLS LAST, job_id DESC NULLS
            LAST, campaign_id DESC NULLS LAST, industry DESC NULLS LAST, location DESC NULLS LAST, impressions DESC NULLS
            LAST, clicks DESC NULLS LAST, apply_count DESC NULLS LAST, cost DESC NULLS LAST, quality_score DESC NULLS
            LAST, device DESC NULLS LAST, hour DESC NULLS LAST, day_of_week DESC NULLS LAST) AS n
        FROM (SELECT *, 0 AS load_no FROM tracking UNION ALL SELECT *, 1 AS load_no FROM tracking_resends)
    ) WHERE n = 1
), added AS (
    SELECT * FROM present EXCEPT SELECT * FROM counted
), withdrawn AS (
    SELECT * FROM counted EXCEPT SELECT * FROM present
), plus AS (
    SELECT campaign_id, sum(coalesce(impressions, 0)) AS i, sum(coalesce(clicks, 0)) AS c, sum(coalesce(apply_count, 0)) AS a,
        avg(CASE WHEN impressions > 0 THEN clicks / impressions ELSE 0 END) AS ctr,
        avg(CASE WHEN clicks > 0 THEN cost / clicks ELSE 0 END) AS cpc,
        avg(CASE WHEN apply_count > 0 THEN cost / apply_count ELSE 0 END) AS cpa,
        avg(CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END) AS roi
    FROM added GROUP BY campaign_id
), minus AS (
    SELECT campaign_id, sum(coalesce(impressions, 0)) AS i, sum(coalesce(clicks, 0)) AS c, sum(coalesce(apply_count, 0)) AS a
    FROM withdrawn GROUP BY campaign_id
), keys AS (
    SELECT campaign_id FROM campaign_rollup UNION SELECT campaign_id FROM added UNION SELECT campaign_id FROM withdrawn
), sides AS (
    SELECT k.campaign_id, p.i IS NOT NULL AS has_added, p.i IS NOT NULL OR m.i IS NOT NULL AS changed, s, p, m
    FROM keys k LEFT JOIN campaign_rollup s ON s.campaign_id IS NOT DISTINCT FROM k.campaign_id
        LEFT JOIN plus p ON p.campaign_id IS NOT DISTINCT FROM k.campaign_id
        LEFT JOIN minus m ON m.campaign_id IS NOT DISTINCT FROM k.campaign_id
)
SELECT campaign_id,
    (CASE WHEN changed THEN coalesce(s.total_impressions, 0) + coalesce(p.i, 0) - coalesce(m.i, 0) ELSE s.total_impressions END)::bigint AS total_impressions,
    (CASE WHEN changed THEN coalesce(s.total_clicks, 0) + coalesce(p.c, 0) - coalesce(m.c, 0) ELSE s.total_clicks END)::bigint AS total_clicks,
    (CASE WHEN changed THEN coalesce(s.total_applies, 0) + coalesce(p.a, 0) - coalesce(m.a, 0) ELSE s.total_applies END)::bigint AS total_applies,
    CASE WHEN has_added THEN p.ctr ELSE s.avg_ctr END AS avg_ctr, CASE WHEN has_added THEN p.cpc ELSE s.avg_cpc END AS avg_cpc,
    CASE WHEN has_added THEN p.cpa ELSE s.avg_cpa END AS avg_cpa, CASE WHEN has_added THEN p.roi ELSE s.avg_roi END AS avg_roi
FROM sides
