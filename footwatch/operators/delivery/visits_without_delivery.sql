SELECT v.*, max(d.delivery_date) AS last_delivery_date,
    (v.visit_date - last_delivery_date)::INT AS idle_days
FROM (SELECT feed, visit_date, adgroup_id, sum(visit)::BIGINT AS visits FROM counted GROUP BY ALL) v
LEFT JOIN (SELECT DISTINCT adgroup_id, delivery_date FROM ad_delivery WHERE ad_impression > 0) d
    ON d.adgroup_id = v.adgroup_id AND d.delivery_date <= v.visit_date
WHERE v.visits > 0 AND v.adgroup_id IS NOT NULL
GROUP BY v.feed, v.visit_date, v.adgroup_id, v.visits
HAVING idle_days IS NULL OR idle_days > 14
