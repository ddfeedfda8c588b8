SELECT count(*) AS n_rows,
       count(*) FILTER (bikes_available_mean < 0) AS neg_bikes,
       count(*) FILTER (docks_available_mean < 0) AS neg_docks,
       count(*) FILTER (precipitation < 0) AS neg_precip,
       count(*) FILTER (temperature_2m < -10 OR temperature_2m > 45) AS weird_temp,
       count(*) FILTER (capacity <= 0) AS zero_capacity,
       count(*) FILTER (bikes_available_mean > capacity) AS bikes_over_capacity
FROM (SELECT *, bikes_available_mean + docks_available_mean AS capacity FROM hours)
LEFT JOIN weather USING (time_hour)
