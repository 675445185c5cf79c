SELECT campaign_id, dim_rows, conflict, coalesce(visits, 0)::BIGINT AS offline_visits,
    offline_visits * (dim_rows - 1) AS excess_visits
FROM (
    SELECT campaign_id, count(*) AS dim_rows,
        CASE WHEN count(DISTINCT (account_id, tenant_id)) > 1 THEN 'owner'
            WHEN count(DISTINCT (business_line, business_type)) > 1 THEN 'codes'
            WHEN count(DISTINCT (account_name, tenant_name, start_date)) > 1 THEN 'details'
            ELSE 'copy' END AS conflict
    FROM campaign_dim GROUP BY campaign_id HAVING count(*) > 1
)
LEFT JOIN (SELECT campaign_id, sum(offline) AS visits FROM counted GROUP BY ALL) USING (campaign_id)
