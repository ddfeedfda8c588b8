WITH capped AS (
    SELECT least(n_distinct_hours, quantile_cont(n_distinct_hours, 0.99) OVER ()) AS value
    FROM stations
),
bins AS (
    SELECT unnest(range(50))::INT AS bin, low, (high - low) / 50 AS width
    FROM (SELECT 0.5 * (min(value) = max(value))::INT AS margin,
                 min(value) - margin AS low, max(value) + margin AS high
          FROM capped HAVING count(*) > 0)
)
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end,
       count(value) AS n_stations
FROM bins LEFT JOIN capped
  ON value >= low + bin * width - 1e-9 AND (value < low + (bin + 1) * width - 1e-9 OR bin = 49)
GROUP BY ALL
