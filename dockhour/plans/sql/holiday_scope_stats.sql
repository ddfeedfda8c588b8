SELECT holiday_scope_final, count(*) AS n_rows, avg(bikes_available_mean) AS mean_bikes,
       stddev_samp(bikes_available_mean) AS std_bikes
FROM period_hours JOIN conditions USING (time_hour)
GROUP BY holiday_scope_final
