SELECT name AS column_name, value AS null_count,
       row_number() OVER (ORDER BY value DESC, name)::INT AS rank
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, source_month)))
               FROM hours LEFT JOIN weather USING (time_hour))
      ON COLUMNS(*))
