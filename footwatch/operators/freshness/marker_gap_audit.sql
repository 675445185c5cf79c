SELECT log_source, log_key, marker_day, len(hours) AS markers,
    coalesce(array_to_string([h FOR h IN range(24) IF NOT list_contains(hours, h)], ','), '')
        AS missing_hours,
    coalesce(array_to_string([h FOR h IN range(24) IF len([x FOR x IN hours IF x = h]) > 1], ','),
        '')
        AS retried_hours,
    CASE WHEN len(hours) = 24 AND missing_hours <> '' THEN 'false_ready'
        WHEN len(hours) <> 24 AND missing_hours = '' THEN 'false_blocked'
        ELSE 'incomplete' END AS verdict
FROM (
    SELECT log_source, log_key, marker_day, list_sort(list(log_hour)) AS hours FROM hourly_markers
    GROUP BY ALL
)
WHERE hours <> range(24)
