SELECT delivery_date, count(DISTINCT campaign_id) AS campaigns,
    count(DISTINCT campaign_id) FILTER (enabled_day <= delivery_date) AS enabled_campaigns,
    enabled_campaigns / nullif(campaigns, 0) AS adoption_rate
FROM monitored LEFT JOIN campaign_dim USING (campaign_id)
LEFT JOIN enabled_accounts USING (account_id)
GROUP BY delivery_date
