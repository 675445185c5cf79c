WITH finished AS (
    SELECT country, visit_day, max(first_written) AS completed_at
    FROM (
        SELECT right(log_key, 2) AS country, marker_day AS visit_day, log_hour,
            min(written_at) AS first_written
        FROM hourly_markers
        WHERE log_source = 'primary' AND log_key IN ('visits_us', 'visits_ca')
            AND log_hour BETWEEN 0 AND 23
        GROUP BY ALL
    )
    GROUP BY ALL HAVING count(first_written) = 24
)
SELECT country, visit_day, completed_at, count(DISTINCT (hour_local, uid, poi_hash)) AS true_visits,
    true_visits - count(DISTINCT (hour_local, uid, poi_hash)) FILTER (loaded_at <= completed_at)
        AS missed_visits,
    missed_visits / true_visits AS missed_share
FROM finished JOIN sightings USING (country, visit_day)
GROUP BY country, visit_day, completed_at
