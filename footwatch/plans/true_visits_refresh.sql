SELECT d.* FROM daily_true_visits d JOIN ready_days ON source = 'visits_' || country
    AND date <= ready_day
