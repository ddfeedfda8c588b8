SELECT station_id, time_hour, row_number() OVER (ORDER BY time_hour, station_id) AS position,
       if(5 * position <= 4 * count(*) OVER (), 'train', 'test') AS split
FROM panel
