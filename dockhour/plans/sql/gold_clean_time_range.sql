SELECT * FROM period_hours
