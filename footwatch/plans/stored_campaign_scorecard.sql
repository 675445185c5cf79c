WITH campaign_days AS (
    SELECT campaign_id, visit_date AS date, sum(offline) AS offline, sum(online) AS online
    FROM compared JOIN ready_days ON source = 'final' AND visit_date <= ready_day GROUP BY ALL
),
days AS (
    SELECT *, offline * count(offline) OVER week > 2 * sum(offline) OVER week AS offline_spike,
        online * count(online) OVER week > 2 * sum(online) OVER week AS online_spike
    FROM campaign_days
    WINDOW week AS (
        PARTITION BY campaign_id ORDER BY date - DATE '2024-01-01'
        RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    UNION ALL BY NAME
    SELECT campaign_id, date, impressions
    FROM monitor JOIN ready_days ON source = 'delivery' AND date <= ready_day
),
enabled AS (
    SELECT campaign_id, min(enabled_day) AS enabled_day
    FROM campaign_dim JOIN enabled_accounts USING (account_id) GROUP BY ALL
)
SELECT date_trunc('week', date)::DATE AS week_start, campaign_id,
    sum(impressions)::BIGINT AS impressions,
    sum(offline)::BIGINT AS offline_visits, sum(online)::BIGINT AS online_visits,
    (offline_visits - online_visits) / nullif(online_visits, 0) AS deviation,
    count(*) FILTER (offline_spike) AS offline_spikes,
    count(*) FILTER (online_spike) AS online_spikes,
    coalesce(min(enabled_day) <= week_start + 6, false) AS adopted
FROM days LEFT JOIN enabled USING (campaign_id)
WHERE campaign_id IS NOT NULL GROUP BY week_start, campaign_id
