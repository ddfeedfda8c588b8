SELECT model_name, time_hour::DATE AS date, count(*) AS n_rows,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM judged
GROUP BY ALL
