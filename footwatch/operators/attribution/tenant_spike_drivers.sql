WITH campaign_days AS (
    SELECT tenant_id, campaign_id, visit_date, coalesce(sum(visit), 0)::BIGINT AS visits
    FROM counted JOIN campaign_dim USING (campaign_id)
    WHERE feed = 'offline' AND tenant_id IS NOT NULL GROUP BY ALL
),
tenant_days AS (
    SELECT tenant_id, visit_date, sum(visits)::BIGINT AS visits FROM campaign_days GROUP BY ALL
),
spikes AS (
    SELECT d.*, avg(e.visits) AS baseline, count(*) AS days
    FROM tenant_days d JOIN tenant_days e
        ON e.tenant_id = d.tenant_id AND d.visit_date - e.visit_date BETWEEN 1 AND 7
    GROUP BY ALL HAVING d.visits * count(*) > 2 * sum(e.visits)
),
candidates AS (
    SELECT s.*, c.campaign_id, c.visits AS campaign_visits,
        c.visits * s.days - (
            SELECT coalesce(sum(e.visits), 0) FROM campaign_days e
            WHERE e.tenant_id = c.tenant_id AND e.campaign_id = c.campaign_id
                AND c.visit_date - e.visit_date BETWEEN 1 AND 7
        ) AS scaled_excess
    FROM spikes s JOIN campaign_days c USING (tenant_id, visit_date)
)
SELECT tenant_id, visit_date,
    row_number() OVER (PARTITION BY tenant_id, visit_date ORDER BY scaled_excess DESC,
        campaign_id)::INT
        AS driver_rank,
    campaign_id, visits AS tenant_visits, baseline AS tenant_baseline, campaign_visits,
    scaled_excess / days AS excess
FROM candidates QUALIFY driver_rank <= 3
