SELECT model_name, name AS segment, value, count(*) AS n_rows, avg(abs(error)) AS mae
FROM (UNPIVOT (SELECT model_name, error, holiday_any, is_weekend, hour,
                      (precipitation >= 2 IS TRUE)::INT AS is_heavy_rain,
                      (wind_speed_10m >= 25 IS TRUE)::INT AS is_windy
               FROM judged JOIN conditions USING (time_hour))
      ON COLUMNS(* EXCLUDE (model_name, error)))
GROUP BY ALL
