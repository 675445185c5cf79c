WITH days AS (
    SELECT campaign_id, visit_date, coalesce(sum(offline), 0) AS f, coalesce(sum(online), 0) AS n,
        CASE WHEN 5 * f > 6 * n THEN 'above' WHEN 5 * f < 4 * n THEN 'below' END AS direction
    FROM compared GROUP BY campaign_id, visit_date
),
runs AS (
    SELECT *,
        visit_date - row_number()
            OVER (PARTITION BY campaign_id, direction ORDER BY visit_date)::INT AS run
    FROM days WHERE n > 0 AND direction IS NOT NULL
)
SELECT campaign_id, min(visit_date) AS first_day, max(visit_date) AS last_day, direction,
    count(*) AS streak_days, sum(f)::BIGINT AS offline_visits, sum(n)::BIGINT AS online_visits
FROM runs GROUP BY campaign_id, direction, run HAVING count(*) >= 3
