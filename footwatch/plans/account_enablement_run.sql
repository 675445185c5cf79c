SELECT DATE '2024-09-01' AS date_latest_refresh,
    (SELECT count(enabled_date) FROM account_rollout) AS enrolled_rows,
    (SELECT count(DISTINCT account_id) FROM new_snapshot) AS new_accounts,
    (SELECT count(*) FROM enrolled_snapshot) AS enrolled_snapshot_rows,
    (SELECT count(*) FROM new_snapshot) AS new_snapshot_rows
