SELECT visit_date, sum(offline)::BIGINT AS offline_visits, sum(online)::BIGINT AS online_visits,
    offline_visits - online_visits AS difference, difference / nullif(online_visits, 0) AS deviation
FROM compared GROUP BY visit_date
