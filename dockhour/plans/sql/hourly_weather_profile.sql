SELECT hour, avg(bikes_available_mean) AS mean_bikes, avg(temperature_2m) AS mean_temp,
       avg(precipitation) AS mean_precip
FROM period_hours JOIN conditions USING (time_hour)
GROUP BY hour
