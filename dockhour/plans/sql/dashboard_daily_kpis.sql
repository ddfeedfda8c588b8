SELECT date, is_rain, is_windy, holiday_any, count(*) AS n_rows,
       count(DISTINCT station_id) AS n_stations, avg(bikes_available_mean) AS mean_bikes,
       avg(docks_available_mean) AS mean_docks, avg(ebike_mean) AS mean_ebikes,
       avg(temperature_2m) AS mean_temp,
       avg(CASE WHEN capacity > 0 THEN bikes_available_mean / capacity END) AS mean_occupancy
FROM (SELECT *, bikes_available_mean + docks_available_mean AS capacity FROM panel)
JOIN conditions USING (time_hour)
GROUP BY ALL
