-- Publishers of each campaign by mean applications per unit of spend, best first.
SELECT *, rank() OVER (PARTITION BY campaign_id ORDER BY avg_roi DESC NULLS LAST) AS rank FROM (
    SELECT campaign_id, publisher_id, coalesce(sum(clicks), 0)::bigint AS total_clicks, coalesce(sum(apply_count), 0)::bigint AS total_applies,
        coalesce(sum(cost), 0)::double AS total_cost, avg(CASE WHEN cost > 0 THEN apply_count / cost ELSE 0 END) AS avg_roi
    FROM tracking GROUP BY campaign_id, publisher_id
)
