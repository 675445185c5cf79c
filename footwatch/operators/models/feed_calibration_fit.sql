SELECT tenant_id, count(*) AS points, slope, avg(abs(offline - slope * online)) AS mean_abs_error
FROM (
    SELECT *,
        sum(offline * online::DOUBLE) OVER tenant
            / nullif(sum(online * online::DOUBLE) OVER tenant, 0) AS slope
    FROM compared WHERE offline IS NOT NULL AND online IS NOT NULL AND tenant_id IS NOT NULL
    WINDOW tenant AS (PARTITION BY tenant_id)
)
GROUP BY tenant_id, slope
