SELECT CASE WHEN last_updated BETWEEN 0 AND 2147483647
            THEN strftime(make_timestamp(last_updated * 1000000), '%Y-%m-%d')
            ELSE 'unknown' END AS arrival_day,
       count(*) AS n_reports,
       count(*) FILTER (station_id IS NULL) AS n_no_station,
       count(*) FILTER (NOT good_time) AS n_bad_time,
       count(*) FILTER (bikes_available < 0 OR docks_available < 0) AS n_negative,
       count(*) FILTER (bikes_available::BIGINT + docks_available <= 0) AS n_zero_capacity,
       count(*) FILTER (good_time AND last_updated > last_reported + 3600) AS n_late
FROM (SELECT *, (year(time_hour) BETWEEN 2019 AND 2025) IS TRUE AS good_time FROM local_reports)
GROUP BY arrival_day
