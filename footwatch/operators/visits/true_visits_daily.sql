SELECT * FROM daily_true_visits
