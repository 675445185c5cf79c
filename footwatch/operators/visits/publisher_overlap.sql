WITH seen AS (SELECT publishers, unnest(publishers) AS publisher FROM true_visits),
own AS (SELECT publisher, count(*) AS visits FROM seen GROUP BY ALL)
SELECT publisher_a, publisher_b, count(*) AS shared_visits,
    a.visits AS visits_a, b.visits AS visits_b,
    count(*) / (a.visits + b.visits - count(*)) AS overlap
FROM (SELECT publisher AS publisher_a, unnest(publishers) AS publisher_b FROM seen)
JOIN own a ON a.publisher = publisher_a JOIN own b ON b.publisher = publisher_b
WHERE publisher_a < publisher_b
GROUP BY publisher_a, publisher_b, a.visits, b.visits
