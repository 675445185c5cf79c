SELECT * FROM monitor WHERE date <= (SELECT ready_day FROM ready_days WHERE source = 'delivery')
