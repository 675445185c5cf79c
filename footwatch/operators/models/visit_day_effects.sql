WITH RECURSIVE fit AS (
    SELECT 0 AS sweep, campaign_id, visit_date, sum(offline)::BIGINT AS visits,
        0::DOUBLE AS campaign_effect, 0::DOUBLE AS day_effect
    FROM counted WHERE campaign_id IS NOT NULL GROUP BY campaign_id, visit_date HAVING visits > 0
    UNION ALL
    SELECT sweep + 1, campaign_id, visit_date, visits, level,
        median(ln(visits) - level) OVER (PARTITION BY visit_date)
    FROM (
        SELECT *, median(ln(visits) - day_effect) OVER (PARTITION BY campaign_id) AS level FROM fit
    )
    WHERE sweep < 5
)
SELECT campaign_id, visit_date, visits, exp(campaign_effect) AS campaign_level,
    exp(day_effect) AS day_factor, visits / (campaign_level * day_factor) AS surprise
FROM fit WHERE sweep = 5
