SELECT country, publisher_id, is_data_partner, count(*) AS seen_visits,
    count(*) FILTER (witnesses = 1) AS sole_visits, sum(1 / witnesses) AS credited_visits
FROM (
    SELECT country, len(publishers) AS witnesses, unnest(publishers) AS publisher_id
    FROM true_visits
)
JOIN publisher_dim USING (publisher_id)
GROUP BY ALL
