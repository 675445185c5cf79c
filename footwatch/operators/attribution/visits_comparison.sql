SELECT * FROM comparison
