WITH sided AS (
    SELECT unnest(['holiday_any', 'is_rain', 'is_windy']) AS condition,
           unnest([holiday_any, is_rain, is_windy]) AS flag, bikes_available_mean AS value
    FROM period_hours JOIN conditions USING (time_hour)
    WHERE bikes_available_mean IS NOT NULL
),
boxes AS (
    SELECT condition, flag, count(*) AS n_rows, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM sided
    GROUP BY ALL
)
SELECT condition, flag, n_rows, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM sided JOIN boxes USING (condition, flag))
GROUP BY ALL
