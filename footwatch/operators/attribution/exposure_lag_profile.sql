SELECT feed, exposure_type, lag_bucket_id, count(*) AS row_count,
    coalesce(sum(visit), 0)::BIGINT AS visits,
    visits / nullif(sum(visits) OVER (PARTITION BY feed), 0) AS visit_share, is_counted
FROM feed_rows GROUP BY feed, exposure_type, lag_bucket_id, is_counted
