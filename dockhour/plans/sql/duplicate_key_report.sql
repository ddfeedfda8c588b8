SELECT coalesce(sum(n), 0)::BIGINT AS rows_total, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS dup_keys,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_in_dup_groups,
       rows_total - distinct_keys AS surplus_rows,
       coalesce(100 * rows_in_dup_groups / nullif(rows_total, 0), 0) AS pct_rows_in_dup_groups
FROM (SELECT count(*) AS n FROM keyed_hours GROUP BY station_id, time_hour)
