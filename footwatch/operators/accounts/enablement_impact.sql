SELECT account_id, enabled_day,
    coalesce(sum(offline) FILTER (visit_date < enabled_day), 0)::BIGINT AS offline_before,
    coalesce(sum(online) FILTER (visit_date < enabled_day), 0)::BIGINT AS online_before,
    coalesce(sum(offline) FILTER (visit_date >= enabled_day), 0)::BIGINT AS offline_after,
    coalesce(sum(online) FILTER (visit_date >= enabled_day), 0)::BIGINT AS online_after,
    offline_before / nullif(online_before, 0) AS ratio_before,
    offline_after / nullif(online_after, 0) AS ratio_after
FROM compared JOIN enabled_accounts USING (account_id)
WHERE visit_date >= enabled_day - 14 AND visit_date < enabled_day + 14
GROUP BY account_id, enabled_day
