WITH enabled AS (
    SELECT campaign_id, min(enabled_day) AS enabled_day
    FROM campaign_dim JOIN enabled_accounts USING (account_id) GROUP BY ALL
),
delivery AS (
    SELECT date, sum(impressions)::BIGINT AS impressions, count(DISTINCT campaign_id) AS campaigns,
        count(DISTINCT campaign_id) FILTER (enabled_day <= date) AS enabled_campaigns,
        enabled_campaigns / nullif(campaigns, 0) AS adoption_rate
    FROM monitor LEFT JOIN enabled USING (campaign_id)
    JOIN ready_days ON source = 'delivery' AND date <= ready_day
    GROUP BY date
),
observed AS (
    SELECT date, sum(true_visit_total)::BIGINT AS true_visits
    FROM daily_true_visits JOIN ready_days ON source = 'visits_' || country AND date <= ready_day
    GROUP BY date
),
attributed AS (
    SELECT visit_date AS date, sum(offline)::BIGINT AS offline_visits,
        sum(online)::BIGINT AS online_visits,
        offline_visits - online_visits AS difference,
        difference / nullif(online_visits, 0) AS deviation
    FROM compared JOIN ready_days ON source = 'final' AND visit_date <= ready_day
    GROUP BY visit_date
)
SELECT * FROM delivery FULL JOIN observed USING (date) FULL JOIN attributed USING (date)
