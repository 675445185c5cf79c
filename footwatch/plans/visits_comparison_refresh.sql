SELECT * FROM comparison WHERE visit_date <= (SELECT max(visit_day) FROM final_rows)
