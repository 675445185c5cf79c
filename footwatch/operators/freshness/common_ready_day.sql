SELECT online_day, offline_day,
    CASE WHEN online_day < offline_day THEN online_day WHEN online_day >= offline_day
        THEN offline_day END
        AS common_day,
    final_day,
    CASE WHEN common_day < final_day THEN common_day WHEN common_day >= final_day THEN final_day END
        AS load_through
FROM (
    SELECT max(ready_day) FILTER (source = 'online') AS online_day,
        max(ready_day) FILTER (source = 'offline') AS offline_day,
        max(ready_day) FILTER (source = 'final') AS final_day
    FROM ready_days
)
