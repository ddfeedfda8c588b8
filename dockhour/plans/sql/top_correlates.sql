SELECT row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INT AS rank, *
FROM (SELECT column_a AS column_name,
             CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
      FROM signal_grid LEFT JOIN signal_pairs USING (column_a, column_b)
      WHERE column_b = 'bikes_available_mean'
      GROUP BY column_a)
QUALIFY rank <= 10
