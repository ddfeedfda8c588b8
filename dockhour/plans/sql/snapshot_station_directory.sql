SELECT element ->> 'station_id' AS station_id, element ->> 'name' AS name,
       try_cast(element ->> 'lat' AS DOUBLE) AS lat, try_cast(element ->> 'lon' AS DOUBLE) AS lon,
       try_cast(element ->> 'capacity' AS INT) AS capacity, source,
       min(fetched_at) OVER w AS first_seen, max(fetched_at) OVER w AS last_seen,
       count(DISTINCT file_name) OVER w AS n_snapshots
FROM feed_elements
WHERE kind = 'information' AND fetched_at IS NOT NULL AND station_id IS NOT NULL
WINDOW w AS (PARTITION BY station_id)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, file_name DESC, position DESC) = 1
