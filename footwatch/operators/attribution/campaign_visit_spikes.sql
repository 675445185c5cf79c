WITH days AS (
    SELECT feed, campaign_id, visit_date, sum(visit)::BIGINT AS visits
    FROM (
        SELECT 'offline' AS feed, campaign_id, visit_date, offline AS visit FROM compared
        UNION ALL SELECT 'online', campaign_id, visit_date, online FROM compared
    )
    WHERE visit IS NOT NULL GROUP BY ALL
)
SELECT d.*, avg(e.visits) AS baseline,
    coalesce(d.visits * count(e.visits) > 2 * sum(e.visits), false) AS is_spike
FROM days d LEFT JOIN days e
    ON e.feed = d.feed AND e.campaign_id = d.campaign_id AND d.visit_date - e.visit_date BETWEEN 1
        AND 7
GROUP BY d.feed, d.campaign_id, d.visit_date, d.visits
