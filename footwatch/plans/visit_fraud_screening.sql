WITH cloned AS (SELECT uid FROM trails QUALIFY count(*) OVER (PARTITION BY steps) > 1),
roaming AS (
    SELECT uid, hour_local FROM identified_sightings GROUP BY ALL HAVING count(DISTINCT poi_hash) > 5
),
staff AS (
    SELECT uid, poi_hash FROM (
        SELECT uid, poi_hash, visit_day FROM identified_sightings
        GROUP BY ALL HAVING count(DISTINCT hour_local) >= 4
    ) GROUP BY ALL HAVING count(*) >= 3
),
judged AS (
    SELECT country, visit_day,
        CASE WHEN uid IN (FROM cloned) THEN 'cloned' WHEN r.uid IS NOT NULL THEN 'roaming'
            WHEN s.uid IS NOT NULL THEN 'staff' ELSE 'cleared' END AS verdict
    FROM true_visits
    LEFT JOIN roaming r USING (uid, hour_local) LEFT JOIN staff s USING (uid, poi_hash)
)
SELECT country, visit_day, count(*) AS true_visit_total,
    count(*) FILTER (verdict = 'cloned') AS cloned_visits,
    count(*) FILTER (verdict = 'roaming') AS roaming_visits,
    count(*) FILTER (verdict = 'staff') AS staff_visits,
    count(*) FILTER (verdict = 'cleared') AS cleared_visits
FROM judged GROUP BY ALL
