SELECT quantile_cont(bikes_available_mean, 0.01) AS p01_bikes,
       quantile_cont(bikes_available_mean, 0.05) AS p05_bikes,
       quantile_cont(bikes_available_mean, 0.5) AS p50_bikes,
       quantile_cont(bikes_available_mean, 0.95) AS p95_bikes,
       quantile_cont(bikes_available_mean, 0.99) AS p99_bikes,
       quantile_cont(temperature_2m, 0.01) AS p01_temp,
       quantile_cont(temperature_2m, 0.5) AS p50_temp,
       quantile_cont(temperature_2m, 0.99) AS p99_temp,
       quantile_cont(precipitation, 0.99) AS p99_precip,
       quantile_cont(wind_speed_10m, 0.99) AS p99_wind
FROM period_hours LEFT JOIN weather USING (time_hour)
