SELECT level, tenant_id, campaign_id,
    sum(offline)::BIGINT AS offline_visits, sum(online)::BIGINT AS online_visits,
    offline_visits - online_visits AS difference, difference / nullif(online_visits, 0) AS deviation
FROM (
    SELECT 'campaign' AS level, tenant_id, campaign_id, offline, online FROM compared
    UNION ALL SELECT 'tenant', tenant_id, NULL, offline, online FROM compared
    UNION ALL SELECT 'total', NULL, NULL, offline, online FROM compared
)
GROUP BY level, tenant_id, campaign_id
