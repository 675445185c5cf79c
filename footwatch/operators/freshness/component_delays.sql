SELECT component, latest_day, lag_days, state FROM probe_days WHERE board = 'status'
