SELECT DISTINCT ON (station_id)
       station_id, last_reported, last_updated, bikes_available, docks_available, mechanical, ebike
FROM valid_reports
ORDER BY ALL DESC NULLS LAST
