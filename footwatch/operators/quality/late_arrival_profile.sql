SELECT table_name, delay_days, count(*) AS row_count, arrived_share
FROM (
    SELECT table_name, (loaded_at::DATE - day)::INT AS delay_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS arrived_share
    FROM fact_days WHERE day IS NOT NULL AND table_name <> 'final_visits'
)
GROUP BY ALL
