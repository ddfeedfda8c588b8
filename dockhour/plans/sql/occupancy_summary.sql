WITH measured AS (
    SELECT unnest(['capacity_mean', 'occ_ratio']) AS measure,
           unnest([capacity, CASE WHEN capacity > 0 THEN bikes_available_mean / capacity END]) AS value
    FROM (SELECT *, bikes_available_mean + docks_available_mean AS capacity FROM hours)
    UNION ALL
    SELECT 'rows_per_station', count(*) FROM hours WHERE station_id IS NOT NULL GROUP BY station_id
    UNION ALL
    SELECT unnest(['capacity_mean', 'occ_ratio', 'rows_per_station']), NULL
)
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM measured
GROUP BY measure
