WITH days AS (
    SELECT country, poi_hash, visit_day, count(*) AS visits FROM true_visits GROUP BY ALL
),
spikes AS (
    SELECT d.*, avg(e.visits) AS baseline
    FROM days d JOIN days e
        ON e.country = d.country AND e.poi_hash = d.poi_hash
        AND d.visit_day - e.visit_day BETWEEN 1 AND 7
    WHERE d.visits >= 20 GROUP BY ALL HAVING d.visits * count(*) > 2 * sum(e.visits)
),
seen AS (
    SELECT country, poi_hash, visit_day, top_publisher, count(*) AS top_publisher_visits
    FROM (SELECT *, unnest(publishers) AS top_publisher FROM true_visits) GROUP BY ALL
)
SELECT * FROM spikes JOIN seen USING (country, poi_hash, visit_day)
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, poi_hash, visit_day ORDER BY top_publisher_visits DESC, top_publisher
)
