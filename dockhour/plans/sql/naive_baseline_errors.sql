WITH errors AS (
    SELECT unnest(['lag_1h', 'roll3h', 'current']) AS baseline,
           unnest([lag_1h_bikes, roll3h_bikes_mean, bikes_available_mean]) - y_bikes_tplus1 AS error
    FROM series
    WHERE year(time_hour) >= 2025 AND lag_1h_bikes IS NOT NULL AND lag_24h_bikes IS NOT NULL
    UNION ALL
    SELECT unnest(['lag_1h', 'roll3h', 'current']), NULL
)
SELECT baseline, count(error) AS n_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY baseline
