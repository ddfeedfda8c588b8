SELECT CASE WHEN n_distinct_hours < 1000 THEN 'noise_very_sparse'
            WHEN first_year >= 2024 AND n_distinct_hours < 20000 THEN 'new_station'
            WHEN n_distinct_hours < 20000 OR coverage_ratio < 0.9 THEN 'sparse_or_gappy'
            ELSE 'full_coverage' END AS coverage_tag,
       date_trunc('month', time_hour)::DATE AS month_start,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_rows,
       avg(bikes_available_mean) AS mean_bikes
FROM panel JOIN stations USING (station_id)
GROUP BY ALL
