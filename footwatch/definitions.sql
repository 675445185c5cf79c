-- Terms shared by the SQL statements. The run date is 2024-09-01, so recent is after 2024-08-01.
WITH
-- Visits
hour_texts AS (
    SELECT *,
        CASE WHEN regexp_full_match(hour_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])')
            AND hour_local >= '0001' THEN try_cast(left(hour_local, 10) AS DATE) END AS visit_day
    FROM visits
),
sightings AS (
    SELECT v.*, p.is_data_partner
    FROM (SELECT *, unnest(pub_id) AS publisher_id FROM hour_texts) v
    JOIN publisher_dim p USING (publisher_id)
    WHERE country IN ('us', 'ca') AND visit_day IS NOT NULL
        AND is_employee = 0 AND is_open = 1 AND proximity_mode <> 'NA'
),
identified_sightings AS (SELECT * FROM sightings WHERE uid <> '' AND poi_hash <> ''),
true_visits AS (
    SELECT country, visit_day, hour_local, uid, poi_hash,
        bool_or(is_data_partner = 0) AS by_ap, bool_or(is_data_partner = 1) AS by_dp,
        list(DISTINCT publisher_id) AS publishers
    FROM sightings GROUP BY ALL
),
daily_true_visits AS (
    SELECT country, visit_day AS date, count(*) AS true_visit_total,
        count(*) FILTER (by_ap) AS true_visit_ap, count(*) FILTER (by_dp) AS true_visit_dp
    FROM true_visits GROUP BY ALL
),
trails AS (
    SELECT uid, visit_day, list_sort(list(DISTINCT hour_local || poi_hash)) AS steps
    FROM identified_sightings GROUP BY ALL
    HAVING len(steps) >= 3 AND count(DISTINCT poi_hash) >= 2
),
-- Campaigns and accounts
labelled_campaigns AS (
    SELECT c.* REPLACE (coalesce(l.label, '') AS business_line)
    FROM campaign_dim c
    LEFT JOIN (
        VALUES (0, NULL, 'Managed'), (1, [1, 2], 'Reseller'), (1, [3, 5, 6], 'Platform'),
            (1, [4], 'Holding Co')
    ) l (line, kinds, label)
        ON c.business_line = l.line AND (l.kinds IS NULL OR list_contains(l.kinds, c.business_type))
),
enabled_accounts AS (
    SELECT account_id, min(enabled_date) AS enabled_day
    FROM account_rollout WHERE account_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT account_id, min(start_date)
    FROM campaign_dim ANTI JOIN account_rollout USING (account_id)
    WHERE account_id IS NOT NULL AND start_date >= DATE '2024-07-01' GROUP BY ALL
),
account_profiles AS (
    SELECT DISTINCT account_id, account_name, tenant_id, tenant_name, business_line,
        EXISTS (
            FROM campaign_dim c JOIN ad_delivery d USING (campaign_id)
            WHERE c.account_id = a.account_id
                AND d.ad_impression > 0 AND d.delivery_date >= DATE '2024-01-01'
        ) AS flag_spent_2024_onward
    FROM labelled_campaigns a WHERE account_id IS NOT NULL
),
enrolled_snapshot AS (
    SELECT DATE '2024-09-01' AS date_latest_refresh, *
    FROM account_rollout JOIN account_profiles USING (account_id)
    WHERE enabled_date IS NOT NULL
),
new_snapshot AS (
    SELECT DISTINCT DATE '2024-09-01' AS date_latest_refresh, account_id,
        enabled_day AS enabled_date, account_name, tenant_id, tenant_name, business_line,
        true AS flag_spent_2024_onward
    FROM labelled_campaigns JOIN enabled_accounts USING (account_id)
    ANTI JOIN account_rollout USING (account_id)
    WHERE start_date >= DATE '2024-07-01'
),
-- Attribution feeds
feed_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND visit_date >= '0001' THEN try_cast(visit_date AS DATE) END AS visit_day,
        coalesce(
            exposure_type = if(feed = 'offline', 'AD_IMPRESSION', 'IMPRESSION')
            AND lag_bucket_id NOT IN ('-1', '7', '8'), false) AS is_counted
    FROM (
        SELECT 'offline' AS feed, * FROM offline_visits UNION ALL SELECT 'online', *
        FROM online_visits
    )
),
counted AS (
    SELECT * REPLACE (visit_day AS visit_date),
        if(feed = 'offline', visit, NULL) AS offline, if(feed = 'online', visit, NULL) AS online
    FROM feed_rows WHERE is_counted AND visit_day IS NOT NULL
),
feed_sums AS (
    SELECT feed, visit_date, campaign_id, adgroup_id, sum(visit)::BIGINT AS visits,
        sum(if(p.is_data_partner = 0, visit, NULL))::BIGINT AS visit_ap,
        sum(if(p.is_data_partner = 1, visit, NULL))::BIGINT AS visit_dp
    FROM counted c LEFT JOIN publisher_dim p ON c.publisher_id = p.publisher_id::VARCHAR
    GROUP BY ALL
),
compared AS (
    SELECT c.*, f.visit_date, f.adgroup_id,
        f.visits AS offline, f.visit_ap AS offline_ap, f.visit_dp AS offline_dp,
        n.visits AS online, n.visit_ap AS online_ap, n.visit_dp AS online_dp
    FROM (FROM feed_sums WHERE feed = 'offline') f
    LEFT JOIN (FROM feed_sums WHERE feed = 'online') n USING (visit_date, campaign_id, adgroup_id)
    JOIN labelled_campaigns c USING (campaign_id)
),
comparison AS (
    SELECT visit_date, tenant_id, tenant_name, account_id, account_name, campaign_id, adgroup_id,
        business_line, sum(offline)::BIGINT AS offline_visits,
        sum(offline_ap)::BIGINT AS offline_visit_ap, sum(offline_dp)::BIGINT AS offline_visit_dp,
        sum(online)::BIGINT AS online_visits,
        sum(online_ap)::BIGINT AS online_visit_ap, sum(online_dp)::BIGINT AS online_visit_dp
    FROM compared GROUP BY ALL
),
final_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(visit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND visit_date >= '0001' THEN try_cast(visit_date AS DATE) END AS visit_day
    FROM final_visits
),
-- Delivery
monitored AS (
    SELECT d.* FROM ad_delivery d JOIN adgroup_dim g USING (adgroup_id)
    WHERE delivery_date IS NOT NULL AND ad_impression > 0 AND adgroup_type = 'DISPLAY'
        AND adgroup_status = 'ACTIVE' AND del = 0 AND enable_store_visitation = 1
),
device_rules AS (
    SELECT adgroup_id, device_type
    FROM adgroup_targeting
    LEFT JOIN (
        VALUES ('app', 'mobile'), ('web', 'mobile'), ('app,web', 'mobile'), ('web,app', 'mobile'),
            ('desktop', 'desktop'), ('ott', 'ott'),
            ('ctv', 'ctv'), ('ott,ctv', 'ctv'), ('ctv,ott', 'ctv')
    ) classes (target_constraints, device_type) USING (target_constraints)
    WHERE target_type = 6
),
monitor AS (
    SELECT delivery_date AS date, campaign_id, adgroup_id, device_type, total_budget,
        sum(ad_impression)::BIGINT AS impressions
    FROM monitored
    LEFT JOIN adgroup_budget USING (adgroup_id) LEFT JOIN device_rules USING (adgroup_id)
    GROUP BY ALL
),
fact_days AS (
    SELECT 'visits' AS table_name, visit_day AS day, loaded_at FROM hour_texts
    UNION ALL SELECT feed || '_visits', visit_day, loaded_at FROM feed_rows
    UNION ALL SELECT 'ad_delivery', delivery_date, loaded_at FROM ad_delivery
    UNION ALL SELECT 'final_visits', visit_day, NULL FROM final_rows
),
-- Completion log
markers AS (
    SELECT *,
        CASE WHEN log_year BETWEEN 1 AND 9999 AND log_month BETWEEN 1 AND 12
            AND log_day BETWEEN 1 AND 31
            THEN try_cast(printf('%04d-%02d-%02d', log_year, log_month, log_day) AS DATE)
        END AS marker_day
    FROM status_log WHERE log_key IS NOT NULL
),
hourly_markers AS (FROM markers WHERE marker_day IS NOT NULL AND log_hour IS NOT NULL),
probes (board, component, rule, log_source, log_keys) AS (
    VALUES ('status', 'extract', 'quorum', 'primary', ['extract_a', 'extract_b']),
        ('status', 'sl', 'complete', 'secondary', ['location']),
        ('status', 'sciencecore', 'quorum', 'secondary', ['core_a', 'core_b', 'core_c', 'core_d']),
        ('status', 'sighting', 'quorum', 'secondary', ['sightings_a', 'sightings_b']),
        ('status', 'truevisit', 'complete', 'primary', ['visits_us']),
        ('status', 'offline', 'last', 'primary', ['offline']),
        ('status', 'online', 'last', 'primary', ['online']),
        ('status', 'final', 'final', NULL, []),
        ('ready', 'delivery', 'logged', 'secondary', ['delivery']),
        ('ready', 'visits_us', 'complete', 'primary', ['visits_us']),
        ('ready', 'visits_ca', 'complete', 'primary', ['visits_ca']),
        ('ready', 'sightings', 'logged', 'secondary', ['sightings_a', 'sightings_b']),
        ('ready', 'offline', 'logged', 'primary', ['offline']),
        ('ready', 'online', 'logged', 'primary', ['online']),
        ('ready', 'final', 'final', NULL, [])
),
probe_markers AS (
    SELECT board, component, rule, m.*
    FROM probes p JOIN markers m ON m.log_source = p.log_source AND list_contains(log_keys, log_key)
),
probe_candidates AS (
    SELECT board, component, marker_day FROM probe_markers
    WHERE rule = 'logged' AND marker_day > DATE '2024-08-01'
    UNION ALL
    SELECT board, component, marker_day FROM probe_markers
    WHERE rule = 'complete' AND written_at >= TIMESTAMP '2024-08-02'
    GROUP BY ALL HAVING count(log_hour) = 24
    UNION ALL
    SELECT board, component, marker_day FROM (
        SELECT board, component, marker_day, log_hour FROM probe_markers
        WHERE rule = 'quorum' AND marker_day > DATE '2024-08-01' GROUP BY ALL HAVING count(*) >= 2
    ) GROUP BY ALL HAVING count(log_hour) = 24
    UNION ALL
    SELECT board, component,
        first(marker_day ORDER BY written_at DESC NULLS LAST, marker_day DESC NULLS LAST)
    FROM probe_markers WHERE rule = 'last' GROUP BY ALL
    UNION ALL
    SELECT board, component, (SELECT max(visit_day) FROM final_rows) FROM probes
    WHERE rule = 'final'
),
probe_days AS (
    SELECT board, component, max(marker_day) AS latest_day,
        (DATE '2024-09-01' - latest_day)::INT AS lag_days,
        CASE WHEN lag_days IS NULL THEN 'missing' WHEN lag_days > 3 THEN 'late' ELSE 'ok' END
            AS state
    FROM probes LEFT JOIN probe_candidates USING (board, component) GROUP BY board, component
),
ready_days AS (
    SELECT component AS source, latest_day AS ready_day FROM probe_days WHERE board = 'ready'
)
