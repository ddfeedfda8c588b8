SELECT count(*) AS n_stations, min(n_distinct_hours) AS min_rows,
       quantile_cont(n_distinct_hours, 0.25) AS p25, quantile_cont(n_distinct_hours, 0.5) AS p50,
       quantile_cont(n_distinct_hours, 0.75) AS p75, max(n_distinct_hours) AS max_rows
FROM stations
