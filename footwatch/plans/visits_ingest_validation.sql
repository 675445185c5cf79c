SELECT loaded_at::DATE AS load_date,
    CASE WHEN visit_day IS NULL THEN 'bad_hour'
        WHEN regexp_full_match(country, '[a-z][a-z]') IS NOT TRUE THEN 'bad_country'
        WHEN (is_employee IN (0, 1) AND is_open IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        WHEN proximity_mode IS NULL THEN 'no_proximity'
        WHEN coalesce(list_count(pub_id), 0) = 0 THEN 'no_publisher'
        ELSE 'accepted' END AS outcome,
    count(*) AS row_count
FROM hour_texts GROUP BY ALL
