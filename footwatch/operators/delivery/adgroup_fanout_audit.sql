SELECT adgroup_id,
    (SELECT count(*) FROM adgroup_budget b WHERE b.adgroup_id = m.adgroup_id) AS budget_rows,
    (SELECT count(*) FROM device_rules d WHERE d.adgroup_id = m.adgroup_id) AS device_rows,
    impressions, reported_impressions, reported_impressions - impressions AS excess_impressions
FROM (SELECT adgroup_id, sum(ad_impression)::BIGINT AS impressions FROM monitored GROUP BY ALL) m
JOIN (SELECT adgroup_id, sum(impressions)::BIGINT AS reported_impressions FROM monitor GROUP BY ALL)
    USING (adgroup_id)
WHERE reported_impressions > impressions
