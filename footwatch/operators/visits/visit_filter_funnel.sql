WITH judged AS (
    SELECT *,
        CASE WHEN is_employee IS DISTINCT FROM 0 THEN 'employee'
            WHEN is_open IS DISTINCT FROM 1 THEN 'closed'
            WHEN coalesce(proximity_mode, 'NA') = 'NA' THEN 'proximity'
            WHEN list_has_any(pub_id, (SELECT list(publisher_id) FROM publisher_dim)) THEN 'passing'
            ELSE 'publisher' END AS verdict
    FROM hour_texts WHERE country IN ('us', 'ca') AND visit_day IS NOT NULL
)
SELECT country, visit_day, count(*) AS raw_rows,
    count(*) FILTER (verdict = 'employee') AS employee_rows,
    count(*) FILTER (verdict = 'closed') AS closed_rows,
    count(*) FILTER (verdict = 'proximity') AS proximity_rows,
    count(*) FILTER (verdict = 'publisher') AS publisher_rows,
    count(*) FILTER (verdict = 'passing')
        - count(DISTINCT (hour_local, uid, poi_hash)) FILTER (verdict = 'passing')
        AS duplicate_rows,
    count(DISTINCT (hour_local, uid, poi_hash)) FILTER (verdict = 'passing') AS true_visits
FROM judged GROUP BY ALL
