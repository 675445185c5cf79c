SELECT date_trunc('week', visit_date)::DATE AS week_start, p.publisher_id, p.is_data_partner,
    coalesce(sum(offline), 0)::BIGINT AS offline_visits,
    coalesce(sum(online), 0)::BIGINT AS online_visits,
    (offline_visits - online_visits) / nullif(online_visits, 0) AS deviation
FROM counted c LEFT JOIN publisher_dim p ON c.publisher_id = p.publisher_id::VARCHAR
GROUP BY 1, 2, 3
