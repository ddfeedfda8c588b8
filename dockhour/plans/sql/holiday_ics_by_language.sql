SELECT date,
       array_to_string([CASE WHEN token = '\n' THEN chr(10) ELSE right(token, 1) END
                        FOR token IN regexp_extract_all(name, '\\[n,;\\]|.')], '') AS name,
       coalesce([code FOR code IN ['ca', 'es', 'en', 'fr']
                 IF contains(lower(file_name), '_' || code)][1], 'unknown') AS lang,
       min(file_name) AS source_file
FROM calendar_events
WHERE contains(lower(file_name), '.ics')
GROUP BY 1, 2, 3
