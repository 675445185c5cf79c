SELECT DATE '2024-09-01' AS date_latest_refresh, days['extract'] AS date_latest_extract,
    days['sl'] AS date_latest_sl, days['sciencecore'] AS date_latest_sciencecore,
    days['sighting'] AS date_latest_sighting, days['truevisit'] AS date_latest_truevisit,
    days['offline'] AS date_latest_offline, days['final'] AS date_latest_final,
    days['online'] AS date_latest_online
FROM (
    SELECT map_from_entries(list((component, latest_day))) AS days FROM probe_days
    WHERE board = 'status'
)
