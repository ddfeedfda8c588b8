SELECT station_id, n_distinct_hours AS n_hours,
       row_number() OVER (ORDER BY n_distinct_hours, station_id) AS position,
       position / count(*) OVER () AS ecdf
FROM stations
