-- Campaign totals served by two refreshes beside those of the event table after both loads.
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
), unchanged AS (
    SELECT * FROM counted INTERSECT SELECT * FROM present
), second AS (
    SELECT * FROM present WHERE (SELECT c FROM checkpoint) IS NULL OR ts > (SELECT c FROM checkpoint)
), rows_ AS (
    SELECT campaign_id, impressions AS vi, clicks AS vc, apply_count AS va, 0 AS si, 0 AS sc, 0 AS sa, 0 AS missed, 0 AS repeated, 0 AS stale FROM counted
    UNION ALL
    SELECT campaign_id, impressions, clicks, apply_count, 0, 0, 0, 0, 0, 0 FROM second
    UNION ALL
    SELECT campaign_id, 0, 0, 0, impressions, clicks, apply_count,
        (event_id NOT IN (SELECT event_id FROM counted) AND event_id NOT IN (SELECT event_id FROM second))::int,
        (event_id IN (SELECT event_id FROM counted) AND event_id IN (SELECT event_id FROM second))::int,
        (event_id IN (SELECT event_id FROM counted) AND event_id NOT IN (SELECT event_id FROM second)
            AND event_id NOT IN (SELECT event_id FROM unchanged))::int
    FROM present
)
SELECT campaign_id, coalesce(sum(vi), 0)::bigint AS served_impressions, coalesce(sum(vc), 0)::bigint AS served_clicks,
    coalesce(sum(va), 0)::bigint AS served_applies, coalesce(sum(si), 0)::bigint AS source_impressions,
    coalesce(sum(sc), 0)::bigint AS source_clicks, coalesce(sum(sa), 0)::bigint AS source_applies,
    sum(missed)::bigint AS missed_events, sum(repeated)::bigint AS repeated_events, sum(stale)::bigint AS stale_events
FROM rows_ GROUP BY campaign_id
