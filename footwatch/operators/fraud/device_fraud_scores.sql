WITH hours AS (
    SELECT uid, visit_day, hour_local, count(DISTINCT (country, poi_hash)) AS counted,
        count(DISTINCT (country, poi_hash)) FILTER (poi_hash <> '') AS placed,
        count(DISTINCT poi_hash) FILTER (poi_hash <> '') AS places,
        count(DISTINCT (country, poi_hash)) FILTER (len(pub_id) > 20) AS stuffed,
        count(DISTINCT country) AS countries
    FROM sightings WHERE uid <> '' GROUP BY ALL
),
replays AS (SELECT uid, visit_day, count(*) OVER (PARTITION BY steps) > 1 AS is_shared FROM trails),
days AS (
    SELECT uid, sum(counted) AS seen, if(bool_or(is_shared), sum(placed), 0) AS replayed,
        sum(if(places > 5, placed, 0)) AS roaming, if(count(*) > 18, seen, 0) AS sleepless,
        sum(if(countries > 1, counted, 0)) AS cross_border, sum(stuffed) AS stuffed
    FROM hours LEFT JOIN replays USING (uid, visit_day) GROUP BY uid, visit_day
),
devices AS (
    SELECT uid, sum(seen)::BIGINT AS visits, sum(replayed)::BIGINT AS replayed_visits,
        sum(roaming)::BIGINT AS roaming_visits, sum(sleepless)::BIGINT AS sleepless_visits,
        sum(cross_border)::BIGINT AS cross_border_visits, sum(stuffed)::BIGINT AS stuffed_visits,
        sum(seen * (1 - (1 - 0.9 * replayed / seen) * (1 - 0.8 * roaming / seen)
            * (1 - 0.6 * sleepless / seen) * (1 - 0.4 * cross_border / seen)
            * (1 - 0.3 * stuffed / seen))) AS visits_at_risk,
        [9 * replayed_visits, 8 * roaming_visits, 6 * sleepless_visits, 4 * cross_border_visits,
            3 * stuffed_visits] AS weighted
    FROM days GROUP BY uid
)
SELECT * EXCLUDE (weighted), visits_at_risk / (visits + 1) AS fraud_score,
    if(list_max(weighted) > 0,
        ['replayed', 'roaming', 'sleepless', 'cross_border', 'stuffed'][
            list_position(weighted, list_max(weighted))
        ],
        NULL) AS top_signal
FROM devices
UNION ALL
SELECT DISTINCT uid, 0, 0, 0, 0, 0, 0, 0, 0, NULL
FROM visits ANTI JOIN devices USING (uid) WHERE uid <> ''
