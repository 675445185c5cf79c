SELECT * FROM enrolled_snapshot
