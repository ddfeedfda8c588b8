SELECT file_name, position, source, fetched_at, last_updated, element ->> 'station_id' AS station_id,
       try_cast(element ->> 'num_bikes_available' AS INT) AS num_bikes_available,
       try_cast(element ->> 'num_docks_available' AS INT) AS num_docks_available,
       try_cast(element ->> 'last_reported' AS BIGINT) AS last_reported
FROM feed_elements
WHERE kind = 'status' AND fetched_at IS NOT NULL
