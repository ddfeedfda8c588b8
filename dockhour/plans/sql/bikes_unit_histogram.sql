SELECT floor(bikes_available_mean)::INT AS bin, count(*) AS n_rows
FROM hours
WHERE bikes_available_mean BETWEEN 0 AND 60
GROUP BY bin
