SELECT account_id, coalesce(sum(ad_impression), 0)::BIGINT AS impressions,
    max(delivery_date) AS last_delivery_date
FROM campaign_dim
LEFT JOIN (FROM ad_delivery WHERE ad_impression > 0 AND delivery_date >= DATE '2024-01-01')
    USING (campaign_id)
WHERE account_id IN (SELECT account_id FROM account_rollout WHERE enabled_date IS NOT NULL)
GROUP BY account_id
