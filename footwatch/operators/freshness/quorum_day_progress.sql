WITH days AS (
    SELECT component, marker_day, count(*) AS hours_seen,
        count(*) FILTER (tries >= 2) AS quorum_hours,
        quorum_hours = 24 AS is_finished
    FROM (
        SELECT component, marker_day, log_hour, count(*) AS tries FROM probe_markers
        WHERE rule = 'quorum' AND log_hour IS NOT NULL AND marker_day > DATE '2024-08-01'
        GROUP BY ALL
    )
    GROUP BY component, marker_day
)
SELECT days.*, marker_day IS NOT DISTINCT FROM latest_day AS is_latest
FROM days JOIN probe_days USING (component)
