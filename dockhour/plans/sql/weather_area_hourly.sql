SELECT time_hour, avg(COLUMNS(* EXCLUDE (grid_cell, time_hour)))
FROM (SELECT grid_cell, time_hour,
             avg(COLUMNS(* EXCLUDE (response_id, position, grid_cell, time, time_hour)))
      FROM archive_rows
      WHERE time_hour IS NOT NULL
      GROUP BY grid_cell, time_hour)
GROUP BY time_hour
