SELECT * EXCLUDE (visit_day, is_counted),
    concat_ws(',',
        if(visit_day IS NULL, 'bad_date', NULL),
        if(campaign_id IS NULL, 'no_campaign', NULL),
        if(adgroup_id IS NULL, 'no_adgroup', NULL),
        if(regexp_full_match(publisher_id, '0|[1-9][0-9]*'), NULL, 'bad_publisher'),
        if(exposure_type IS NULL, 'no_exposure', NULL),
        if(lag_bucket_id IS NULL, 'no_lag', NULL),
        if(visit >= 0, NULL, 'bad_visit')
    ) AS faults
FROM feed_rows WHERE faults <> ''
