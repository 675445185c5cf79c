SELECT log_source, log_key, hour + INTERVAL 1 HOUR AS first_hour,
    next - INTERVAL 1 HOUR AS last_hour,
    date_diff('hour', hour, next) - 1 AS missing_hours
FROM (
    SELECT log_source, log_key, marker_day + to_hours(log_hour) AS hour,
        lead(hour) OVER (PARTITION BY log_source, log_key ORDER BY hour) AS next
    FROM hourly_markers WHERE log_hour BETWEEN 0 AND 23
)
WHERE missing_hours > 0
