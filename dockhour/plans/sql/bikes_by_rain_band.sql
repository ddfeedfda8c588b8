SELECT band_no, band, count(precipitation) AS n_rows, avg(bikes_available_mean) AS mean_bikes
FROM (VALUES (1, '0', -0.001, 0), (2, '0-0.1', 0, 0.1), (3, '0.1-0.5', 0.1, 0.5),
             (4, '0.5-1', 0.5, 1), (5, '1-2', 1, 2), (6, '2-5', 2, 5), (7, '5+', 5, 100))
     AS bands (band_no, band, low, high)
LEFT JOIN (period_hours JOIN weather USING (time_hour))
  ON precipitation > low AND precipitation <= high
GROUP BY ALL
