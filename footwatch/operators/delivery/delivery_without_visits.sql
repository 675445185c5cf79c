WITH silent AS (
    SELECT adgroup_id, delivery_date, sum(ad_impression) AS shown,
        delivery_date - row_number() OVER (PARTITION BY adgroup_id ORDER BY delivery_date)::INT
            AS run
    FROM monitored m
    WHERE delivery_date IN (SELECT visit_date FROM counted)
        AND NOT EXISTS (FROM counted c
            WHERE c.adgroup_id = m.adgroup_id AND c.visit_date = m.delivery_date)
    GROUP BY adgroup_id, delivery_date
)
SELECT adgroup_id, min(delivery_date) AS first_day, max(delivery_date) AS last_day,
    count(*) AS silent_days, sum(shown)::BIGINT AS impressions
FROM silent GROUP BY adgroup_id, run HAVING count(*) >= 3
