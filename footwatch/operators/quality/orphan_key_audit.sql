WITH used AS (
    SELECT 'visits' AS table_name, 'pub_id' AS column_name, unnest(pub_id)::VARCHAR AS key
    FROM visits
    UNION ALL SELECT 'ad_delivery', 'campaign_id', campaign_id::VARCHAR FROM ad_delivery
    UNION ALL SELECT 'ad_delivery', 'adgroup_id', adgroup_id::VARCHAR FROM ad_delivery
    UNION ALL SELECT feed || '_visits', 'campaign_id', campaign_id::VARCHAR FROM feed_rows
    UNION ALL SELECT feed || '_visits', 'adgroup_id', adgroup_id::VARCHAR FROM feed_rows
    UNION ALL SELECT feed || '_visits', 'publisher_id', publisher_id FROM feed_rows
),
judged AS (
    SELECT *, key IS NULL AS is_null,
        key IS NOT NULL AND CASE column_name
            WHEN 'campaign_id' THEN key NOT IN (SELECT campaign_id::VARCHAR FROM campaign_dim)
            WHEN 'adgroup_id' THEN key NOT IN (SELECT adgroup_id::VARCHAR FROM adgroup_dim)
            ELSE key NOT IN (SELECT publisher_id::VARCHAR FROM publisher_dim) END AS is_orphan
    FROM used
)
SELECT table_name, column_name, count(is_null) AS refs, count(*) FILTER (is_null) AS null_refs,
    count(*) FILTER (is_orphan) AS orphan_refs,
    count(DISTINCT key) FILTER (is_orphan) AS orphan_keys
FROM (
    VALUES ('visits', 'pub_id'), ('ad_delivery', 'campaign_id'), ('ad_delivery', 'adgroup_id'),
        ('online_visits', 'campaign_id'), ('online_visits', 'adgroup_id'),
        ('online_visits', 'publisher_id'),
        ('offline_visits', 'campaign_id'), ('offline_visits', 'adgroup_id'),
        ('offline_visits', 'publisher_id')
) checks (table_name, column_name)
LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
