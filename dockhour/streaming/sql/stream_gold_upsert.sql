SELECT * FROM weighted_hours LEFT JOIN weather USING (time_hour)
