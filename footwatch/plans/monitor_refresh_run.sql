WITH due AS (
    SELECT 'campaign_monitor' AS table_name, 'delivery' AS source, date AS day,
        impressions AS measure FROM monitor
    UNION ALL SELECT 'visits_comparison', 'final', visit_date, offline_visits FROM comparison
    UNION ALL SELECT 'true_visits_' || country, 'visits_' || country, date, true_visit_total
        FROM daily_true_visits
),
stored AS (
    SELECT table_name, day, measure FROM due JOIN ready_days USING (source) WHERE day <= ready_day
    UNION ALL SELECT 'component_status', DATE '2024-09-01', NULL
)
SELECT table_name, count(day) AS stored_rows, count(DISTINCT day) AS stored_days,
    min(day) AS first_day, max(day) AS last_day, sum(measure)::BIGINT AS measure_total
FROM unnest(
    ['campaign_monitor', 'component_status', 'visits_comparison', 'true_visits_us',
        'true_visits_ca']
) t (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
