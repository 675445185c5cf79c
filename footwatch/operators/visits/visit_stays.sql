WITH hours AS (
    SELECT DISTINCT country, uid, poi_hash, (hour_local || ':00:00')::TIMESTAMP AS hour
    FROM identified_sightings
),
stays AS (
    SELECT country, min(hour)::DATE AS start_day, count(*) AS stay_hours
    FROM (
        SELECT *,
            hour - to_hours(row_number() OVER (PARTITION BY country, uid, poi_hash ORDER BY hour))
                AS run
        FROM hours
    )
    GROUP BY country, uid, poi_hash, run
)
SELECT country, start_day, stay_hours, count(*) AS stays,
    sum(stay_hours - 1)::BIGINT AS extra_visits
FROM stays GROUP BY ALL
