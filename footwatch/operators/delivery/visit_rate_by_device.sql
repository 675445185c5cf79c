WITH days AS (
    SELECT adgroup_id, delivery_date AS visit_date, sum(ad_impression) AS shown FROM monitored
    GROUP BY ALL
),
attributed AS (
    SELECT adgroup_id, visit_date, sum(offline) AS f, sum(online) AS n FROM counted GROUP BY ALL
),
devices AS (
    SELECT adgroup_id, if(count(DISTINCT device_type) > 1, 'mixed', min(device_type)) AS device_type
    FROM device_rules GROUP BY adgroup_id
)
SELECT date_trunc('week', visit_date)::DATE AS week_start, device_type,
    sum(shown)::BIGINT AS impressions,
    coalesce(sum(f), 0)::BIGINT AS offline_visits, coalesce(sum(n), 0)::BIGINT AS online_visits,
    1000 * offline_visits / impressions AS offline_rate,
    1000 * online_visits / impressions AS online_rate
FROM days LEFT JOIN attributed USING (adgroup_id, visit_date) LEFT JOIN devices USING (adgroup_id)
GROUP BY 1, 2
