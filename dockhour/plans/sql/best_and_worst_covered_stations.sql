SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY sign * n_distinct_hours, station_id)::INT AS rank,
       station_id, n_distinct_hours AS n_hours
FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS sign, unnest([10, 30]) AS size
      FROM stations)
QUALIFY rank <= size
