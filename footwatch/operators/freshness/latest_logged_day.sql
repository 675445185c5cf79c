SELECT log_source, log_key, max(marker_day) FILTER (marker_day > DATE '2024-08-01') AS ready_day
FROM markers GROUP BY ALL
