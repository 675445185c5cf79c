SELECT t.table_name, min(day) AS first_day, max(day) AS last_day,
    coalesce(last_day - first_day + 1 - count(DISTINCT day), 0) AS absent_days,
    count(f.table_name) - count(day) AS undated_rows
FROM unnest(['visits', 'online_visits', 'offline_visits', 'final_visits',
    'ad_delivery']) t (table_name)
LEFT JOIN fact_days f ON f.table_name = t.table_name
GROUP BY t.table_name
