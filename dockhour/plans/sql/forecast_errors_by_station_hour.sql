WITH latest AS (
    SELECT forecast_id FROM forecast_log
    QUALIFY time_hour >= max(time_hour) OVER () - INTERVAL 90 DAY
        AND row_number() OVER (PARTITION BY model_name, station_id, time_hour
                               ORDER BY scored_at DESC, forecast_id DESC) = 1
)
SELECT model_name, station_id, hour(time_hour)::INT AS hour, count(*) AS n_rows,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM judged JOIN latest USING (forecast_id)
GROUP BY ALL
