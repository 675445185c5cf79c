SELECT log_source, log_key, marker_day,
    count(*) FILTER (marker_day > DATE '2024-08-01') AS logged_markers,
    count(log_hour) FILTER (written_at::DATE > DATE '2024-08-01') AS hourly_markers,
    hourly_markers = 24 AS is_complete
FROM markers SEMI JOIN probe_markers USING (log_source, log_key)
WHERE marker_day IS NOT NULL
GROUP BY log_source, log_key, marker_day HAVING logged_markers + hourly_markers > 0
