SELECT visit_date,
    CASE WHEN campaign_id IS NULL OR campaign_id NOT IN (SELECT campaign_id FROM campaign_dim)
            THEN 'unknown_campaign'
        WHEN n.feed IS NULL THEN 'offline_only'
        WHEN f.feed IS NULL THEN 'online_only'
        WHEN coalesce(f.visits, 0) = coalesce(n.visits, 0) THEN 'equal'
        ELSE 'different' END AS outcome,
    count(*) AS key_count,
    coalesce(sum(f.visits), 0)::BIGINT AS offline_visits,
    coalesce(sum(n.visits), 0)::BIGINT AS online_visits
FROM (FROM feed_sums WHERE feed = 'offline') f
FULL JOIN (FROM feed_sums WHERE feed = 'online') n USING (visit_date, campaign_id, adgroup_id)
GROUP BY 1, 2
