SELECT count(*) AS n_rows,
       avg((precipitation >= 1 IS TRUE)::INT) AS pct_rain_heavy,
       avg((wind_speed_10m >= 25 IS TRUE)::INT) AS pct_wind_strong,
       avg((temperature_2m <= 5 IS TRUE)::INT) AS pct_cold,
       avg((temperature_2m >= 30 IS TRUE)::INT) AS pct_hot,
       avg(is_holiday) AS pct_holiday, avg(is_weekend) AS pct_weekend
FROM period_hours JOIN conditions USING (time_hour)
