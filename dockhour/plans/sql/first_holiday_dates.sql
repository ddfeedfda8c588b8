SELECT date, holiday_scope, holiday_name, count(*) AS n_rows
FROM hours JOIN conditions USING (time_hour)
WHERE holiday_any = 1
GROUP BY ALL
ORDER BY date
LIMIT 30
