SELECT uid, poi_hash, count(*) FILTER (hours >= 4) AS long_days, count(*) AS seen_days,
    sum(hours)::BIGINT AS seen_hours, min(visit_day) AS first_day, max(visit_day) AS last_day
FROM (
    SELECT uid, poi_hash, visit_day, count(DISTINCT hour_local) AS hours
    FROM identified_sightings GROUP BY ALL
)
GROUP BY ALL HAVING long_days >= 3
