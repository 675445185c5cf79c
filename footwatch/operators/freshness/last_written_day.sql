SELECT log_source, log_key,
    first(marker_day ORDER BY written_at DESC NULLS LAST, marker_day DESC NULLS LAST) AS last_day,
    max(written_at) AS last_written_at, max(marker_day) AS newest_day,
    coalesce(last_day < newest_day, false) AS moved_back
FROM markers GROUP BY log_source, log_key
