WITH facts AS (
    SELECT account_id, enabled_day,
        (SELECT count(DISTINCT campaign_id) FROM campaign_dim c WHERE c.account_id = a.account_id)
            AS campaigns,
        EXISTS (FROM account_rollout r WHERE r.account_id = a.account_id) AS listed,
        EXISTS (
            FROM account_profiles p WHERE p.account_id = a.account_id AND flag_spent_2024_onward
        ) AS spent
    FROM (SELECT account_id FROM campaign_dim UNION SELECT account_id FROM account_rollout) a
    LEFT JOIN enabled_accounts USING (account_id)
    WHERE account_id IS NOT NULL
)
SELECT account_id,
    CASE WHEN campaigns = 0 THEN 'no_campaigns'
        WHEN listed THEN if(enabled_day IS NULL, 'held_back', 'enrolled')
        ELSE if(enabled_day IS NULL, 'not_enabled', 'default') END AS state,
    if(campaigns > 0, enabled_day, NULL) AS enabled_day, campaigns, spent AS flag_spent_2024_onward
FROM facts
