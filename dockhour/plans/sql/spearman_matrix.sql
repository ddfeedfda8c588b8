WITH ranked AS (
    SELECT column_a, column_b,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM signal_pairs
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY round(x, 9)),
           by_y AS (PARTITION BY column_a, column_b ORDER BY round(y, 9))
)
SELECT column_a, column_b, count(rank_x) AS n_pairs,
       CASE WHEN min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y)
            THEN corr(rank_x, rank_y) END AS correlation
FROM signal_grid LEFT JOIN ranked USING (column_a, column_b)
GROUP BY ALL
