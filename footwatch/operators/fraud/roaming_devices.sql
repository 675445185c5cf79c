SELECT uid, count(*) FILTER (places > 5) AS suspect_hours,
    (sum(places) FILTER (places > 5))::BIGINT AS suspect_visits, sum(places)::BIGINT AS all_visits,
    max(places) AS peak_places, first(hour_local ORDER BY places DESC, hour_local) AS peak_hour
FROM (
    SELECT uid, hour_local, count(DISTINCT poi_hash) AS places FROM identified_sightings
    GROUP BY ALL
)
GROUP BY ALL HAVING suspect_hours > 0
