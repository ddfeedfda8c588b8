SELECT DISTINCT date, name, 'catalunya' AS scope
FROM calendar_events
WHERE contains(lower(file_name), 'ics')
