WITH listed AS (
    SELECT kind, stem, element ->> 'station_id' AS station_id,
           try_cast(element ->> 'num_bikes_available' AS INT) AS bikes,
           try_cast(element ->> 'capacity' AS INT) AS size
    FROM feed_elements
    WHERE station_id IS NOT NULL
)
SELECT station_id, count(*) AS n_readings,
       count(*) FILTER (capacity IS NULL) AS n_no_capacity,
       count(*) FILTER (capacity <= 0) AS n_zero_capacity,
       count(*) FILTER (bikes > capacity) AS n_over_capacity,
       avg(CASE WHEN capacity > 0 THEN bikes / capacity END) AS mean_occupancy
FROM listed
LEFT JOIN (SELECT stem, station_id, max(size) AS capacity FROM listed
           WHERE kind = 'information' GROUP BY ALL) USING (stem, station_id)
WHERE kind = 'status'
GROUP BY station_id
