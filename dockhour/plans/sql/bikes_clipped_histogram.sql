WITH clipped AS (
    SELECT greatest(bikes_available_mean, 0) AS value FROM hours WHERE bikes_available_mean IS NOT NULL
),
bins AS (
    SELECT unnest(range(60))::INT AS bin, low, (high - low) / 60 AS width
    FROM (SELECT 0.5 * (min(value) = max(value))::INT AS margin,
                 min(value) - margin AS low, max(value) + margin AS high
          FROM clipped HAVING count(*) > 0)
)
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end, count(value) AS n_rows
FROM bins LEFT JOIN clipped
  ON value >= low + bin * width - 1e-9 AND (value < low + (bin + 1) * width - 1e-9 OR bin = 59)
GROUP BY ALL
