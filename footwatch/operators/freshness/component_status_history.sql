WITH runs AS (
    SELECT DISTINCT written_at::DATE AS run_date FROM status_log WHERE written_at IS NOT NULL
),
seen AS (FROM runs JOIN probe_markers ON written_at::DATE <= run_date WHERE board = 'status'),
candidates AS (
    SELECT run_date, component, marker_day FROM seen
    WHERE rule = 'complete' AND written_at::DATE > run_date - 31 GROUP BY ALL
    HAVING count(log_hour) = 24
    UNION ALL
    SELECT run_date, component, marker_day FROM (
        SELECT run_date, component, marker_day, log_hour FROM seen
        WHERE rule = 'quorum' AND marker_day > run_date - 31 GROUP BY ALL HAVING count(*) >= 2
    ) GROUP BY ALL HAVING count(log_hour) = 24
    UNION ALL
    SELECT run_date, component,
        first(marker_day ORDER BY written_at DESC, marker_day DESC NULLS LAST)
    FROM seen WHERE rule = 'last' GROUP BY ALL
    UNION ALL
    SELECT run_date, unnest((SELECT list(component) FROM probes
        WHERE board = 'status' AND rule <> 'final')), NULL
    FROM runs
)
SELECT run_date, component, max(marker_day) AS latest_day, (run_date - latest_day)::INT AS lag_days
FROM candidates GROUP BY run_date, component
