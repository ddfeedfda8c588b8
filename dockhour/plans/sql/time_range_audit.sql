SELECT coalesce(source_month::VARCHAR, 'total') AS source, count(*) AS rows_in,
       count(*) FILTER (kept) AS rows_kept, rows_in - rows_kept AS rows_removed,
       count(*) FILTER (year(time_hour) < 2019) AS rows_too_early,
       count(*) FILTER (year(time_hour) > 2025) AS rows_too_late,
       count(*) FILTER (time_hour IS NULL) AS rows_no_time,
       min(time_hour) FILTER (kept) AS first_kept, max(time_hour) FILTER (kept) AS last_kept
FROM (SELECT *, year(time_hour) BETWEEN 2019 AND 2025 AS kept FROM hours)
GROUP BY ROLLUP (source_month)
