SELECT date_trunc('week', delivery_date)::DATE AS week_start, tenant_id, business_line,
    sum(ad_impression)::BIGINT AS impressions,
    sum(if(enabled_day <= delivery_date, ad_impression, 0))::BIGINT AS enabled_impressions,
    enabled_impressions / impressions AS enabled_share
FROM monitored JOIN labelled_campaigns USING (campaign_id)
LEFT JOIN enabled_accounts USING (account_id)
GROUP BY 1, 2, 3
