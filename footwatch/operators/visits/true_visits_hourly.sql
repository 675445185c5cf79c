SELECT country, hour_local, count(*) AS true_visit_total,
    count(*) FILTER (by_ap) AS true_visit_ap, count(*) FILTER (by_dp) AS true_visit_dp
FROM true_visits GROUP BY ALL
