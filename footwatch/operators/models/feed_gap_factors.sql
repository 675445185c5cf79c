WITH RECURSIVE fit AS (
    SELECT 0 AS sweep, campaign_id, publisher_id, sum(offline) AS f, sum(online) AS n,
        1::DOUBLE AS by_campaign, 1::DOUBLE AS by_publisher
    FROM counted WHERE campaign_id IS NOT NULL AND publisher_id IS NOT NULL
    GROUP BY campaign_id, publisher_id HAVING f > 0 AND n > 0
    UNION ALL
    SELECT sweep + 1, campaign_id, publisher_id, f, n, fitted,
        sum(f) OVER (PARTITION BY publisher_id) / sum(n * fitted) OVER (PARTITION BY publisher_id)
    FROM (
        SELECT *, sum(f) OVER campaign / sum(n * by_publisher) OVER campaign AS fitted
        FROM fit WINDOW campaign AS (PARTITION BY campaign_id)
    )
    WHERE sweep < 10
)
SELECT kind, member, count(*) AS cells,
    sum(f)::BIGINT AS offline_visits, sum(n)::BIGINT AS online_visits,
    any_value(factor) AS factor
FROM (
    SELECT 'campaign' AS kind, campaign_id::VARCHAR AS member, by_campaign AS factor, * FROM fit
    UNION ALL SELECT 'publisher', publisher_id, by_publisher, * FROM fit
)
WHERE sweep = 10 GROUP BY kind, member
