WITH dated AS (FROM hour_texts WHERE country IN ('us', 'ca') AND visit_day IS NOT NULL),
slots AS (
    SELECT unnest(['us', 'ca']) AS country, hour, strftime(hour, '%Y-%m-%d %H') AS hour_local
    FROM (
        SELECT unnest(range(min(visit_day), max(visit_day) + 1, INTERVAL 1 HOUR)) AS hour FROM dated
    )
),
counts AS (
    SELECT country, hour_local,
        (SELECT count(*) FROM dated d WHERE d.country = s.country AND d.hour_local = s.hour_local)
            AS visit_rows,
        (
            SELECT count(*) FROM hourly_markers
            WHERE log_source = 'primary' AND log_key = 'visits_' || s.country
                AND marker_day = s.hour::DATE AND log_hour = hour(s.hour)
        ) AS markers
    FROM slots s
)
SELECT *, if(visit_rows > 0, if(markers > 0, 'ok', 'unmarked'),
    if(markers > 0, 'marked_empty', 'absent')) AS state
FROM counts
