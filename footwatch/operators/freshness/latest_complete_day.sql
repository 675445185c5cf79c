SELECT log_source, log_key, max(complete.marker_day) AS ready_day
FROM (SELECT DISTINCT log_source, log_key FROM markers)
LEFT JOIN (
    SELECT log_source, log_key, marker_day FROM hourly_markers
    WHERE written_at >= TIMESTAMP '2024-08-02' GROUP BY ALL HAVING count(*) = 24
) complete USING (log_source, log_key)
GROUP BY ALL
