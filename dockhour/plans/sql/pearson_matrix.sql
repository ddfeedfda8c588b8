SELECT column_a, column_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM signal_grid LEFT JOIN signal_pairs USING (column_a, column_b)
GROUP BY ALL
