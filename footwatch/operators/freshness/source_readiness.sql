SELECT component AS source, latest_day AS ready_day, lag_days, state FROM probe_days
WHERE board = 'ready'
