SELECT hour, count(*) FILTER (holiday_any = 1) AS n_holiday,
       count(*) FILTER (holiday_any = 0) AS n_other,
       avg(bikes) FILTER (holiday_any = 1) AS mean_holiday,
       avg(bikes) FILTER (holiday_any = 0) AS mean_other,
       mean_holiday - mean_other AS difference
FROM (SELECT station_id, time_hour, avg(bikes_available) AS bikes
      FROM valid_reports WHERE bikes_available IS NOT NULL GROUP BY ALL)
JOIN conditions USING (time_hour)
GROUP BY hour
