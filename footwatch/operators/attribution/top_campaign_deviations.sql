SELECT week_start, tenant_id,
    row_number() OVER (
        PARTITION BY week_start, tenant_id ORDER BY abs(offline_visits - online_visits) DESC,
        campaign_id
    )::INT AS gap_rank,
    campaign_id, offline_visits, online_visits, offline_visits - online_visits AS difference
FROM (
    SELECT date_trunc('week', visit_date)::DATE AS week_start, tenant_id, campaign_id,
        coalesce(sum(offline), 0)::BIGINT AS offline_visits,
        coalesce(sum(online), 0)::BIGINT AS online_visits
    FROM compared GROUP BY ALL
)
WHERE offline_visits <> online_visits
QUALIFY gap_rank <= 5
