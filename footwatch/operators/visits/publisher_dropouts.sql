WITH daily AS (
    SELECT country, publisher_id, visit_day, count(*) AS seen FROM sightings GROUP BY ALL
)
SELECT country, publisher_id, visit_day, coalesce(seen, 0) AS sightings,
    avg(coalesce(seen, 0)) OVER (
        PARTITION BY country, publisher_id ORDER BY visit_day
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS baseline
FROM (SELECT DISTINCT country, publisher_id FROM daily)
JOIN (SELECT DISTINCT country, visit_day FROM daily) USING (country)
LEFT JOIN daily USING (country, publisher_id, visit_day)
QUALIFY baseline >= 20 AND 2 * coalesce(seen, 0) < baseline
