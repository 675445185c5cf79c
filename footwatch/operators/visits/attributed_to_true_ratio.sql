SELECT visit_date, coalesce(t.visits, 0) AS true_visits,
    coalesce(a.offline, 0)::BIGINT AS offline_visits,
    coalesce(a.online, 0)::BIGINT AS online_visits,
    offline_visits / t.visits AS offline_ratio, online_visits / t.visits AS online_ratio
FROM (SELECT visit_day AS visit_date, count(*) AS visits FROM true_visits GROUP BY ALL) t
FULL JOIN (
    SELECT visit_date, sum(offline) AS offline, sum(online) AS online FROM counted GROUP BY ALL
) a USING (visit_date)
