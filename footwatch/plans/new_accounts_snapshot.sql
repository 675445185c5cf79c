SELECT * FROM new_snapshot
