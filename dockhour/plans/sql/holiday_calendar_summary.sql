SELECT count(*) AS n_rows, count(DISTINCT holiday_date) AS n_dates,
       min(holiday_date) AS first_date, max(holiday_date) AS last_date,
       coalesce(array_to_string(list_sort(list_distinct(list(year(holiday_date)))), ','), '') AS years
FROM holiday_days
