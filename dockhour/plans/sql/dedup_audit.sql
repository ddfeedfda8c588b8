SELECT *, rows_in - rows_out AS rows_removed
FROM (SELECT coalesce(source_month::VARCHAR, 'within_months') AS source, count(*) AS rows_in,
             count(DISTINCT (source_month, station_id, time_hour)) AS rows_out
      FROM keyed_hours
      GROUP BY ROLLUP (source_month)
      UNION ALL
      SELECT 'global', count(*), count(DISTINCT (station_id, time_hour)) FROM keyed_hours)
