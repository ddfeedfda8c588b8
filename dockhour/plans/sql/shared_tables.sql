-- Common table expressions that the statement of any job may read.
WITH
hours AS (
    SELECT row_id, source_month, station_id, time_hour,
           CASE WHEN NOT isnan(COLUMNS('_mean$')) THEN COLUMNS('_mean$') END, obs_count
    FROM station_hours
),
keyed_hours AS (
    SELECT * FROM hours WHERE station_id IS NOT NULL AND time_hour IS NOT NULL
),
period_hours AS (
    SELECT * FROM hours WHERE year(time_hour) BETWEEN 2019 AND 2025
),
valid_hours AS (
    SELECT * FROM period_hours WHERE station_id IS NOT NULL
),
first_rows AS (
    SELECT * FROM keyed_hours
    QUALIFY row_number() OVER (PARTITION BY station_id, time_hour ORDER BY row_id) = 1
),
first_rows_per_month AS (
    SELECT * FROM keyed_hours
    QUALIFY row_number() OVER (PARTITION BY source_month, station_id, time_hour ORDER BY row_id) = 1
),
panel AS (
    SELECT * EXCLUDE (row_id, source_month) FROM first_rows
    WHERE year(time_hour) BETWEEN 2019 AND 2025
),
series AS (
    SELECT *,
           lag(bikes_available_mean, 1) OVER w AS lag_1h_bikes,
           lag(bikes_available_mean, 2) OVER w AS lag_2h_bikes,
           lag(bikes_available_mean, 24) OVER w AS lag_24h_bikes,
           avg(bikes_available_mean) OVER (w ROWS 2 PRECEDING) AS roll3h_bikes_mean,
           lead(bikes_available_mean) OVER w AS y_bikes_tplus1
    FROM panel
    WINDOW w AS (PARTITION BY station_id ORDER BY time_hour)
),
weighted_hours AS (
    SELECT station_id, time_hour,
           coalesce(sum(COLUMNS('_mean$') * obs_count) FILTER (obs_count > 0)
                        / sum(CASE WHEN COLUMNS('_mean$') IS NOT NULL AND obs_count > 0
                                   THEN obs_count END),
                    avg(COLUMNS('_mean$'))),
           coalesce(sum(obs_count), 0)::BIGINT AS obs_count,
           count(*) AS n_merged
    FROM valid_hours
    GROUP BY station_id, time_hour
),
stations AS (
    SELECT station_id, count(*) AS n_rows, count(DISTINCT time_hour) AS n_distinct_hours,
           min(time_hour) AS min_time, max(time_hour) AS max_time,
           year(min_time)::INT AS first_year, year(max_time)::INT AS last_year,
           count(DISTINCT time_hour::DATE) AS n_days,
           date_diff('hour', min_time, max_time) + 1 AS expected_hours,
           n_distinct_hours / expected_hours AS coverage_ratio
    FROM valid_hours
    GROUP BY station_id
),
time_cuts AS (
    SELECT min(time_hour) FILTER (5 * place >= 4 * n) AS cut_ridge,
           min(time_hour) FILTER (5 * place > 4 * n) AS cut_boosting
    FROM (SELECT time_hour, row_number() OVER (ORDER BY time_hour) AS place, count(*) OVER () AS n
          FROM panel)
),
weather AS (
    SELECT time_hour,
           CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (row_id, time_hour)))
                THEN COLUMNS(* EXCLUDE (row_id, time_hour)) END
    FROM weather_hours
    QUALIFY row_number() OVER (PARTITION BY time_hour ORDER BY row_id) = 1
),
calendar AS (
    SELECT holiday_date,
           string_agg(DISTINCT holiday_scope, '|' ORDER BY holiday_scope) AS holiday_scope,
           string_agg(DISTINCT holiday_name, '|' ORDER BY holiday_name) AS holiday_name,
           bool_or(lang = 'es') AS in_spanish
    FROM holiday_days
    GROUP BY holiday_date
),
local_reports AS (
    SELECT *, date_trunc('hour', make_timestamp(last_reported * 1000000)) AS utc_hour,
           timezone('Europe/Madrid', timezone('UTC', utc_hour)) AS time_hour
    FROM (SELECT * REPLACE (CASE WHEN last_reported BETWEEN 0 AND 2147483647
                                 THEN last_reported END AS last_reported)
          FROM status_reports)
),
valid_reports AS (
    SELECT * FROM local_reports
    WHERE station_id IS NOT NULL AND year(time_hour) BETWEEN 2019 AND 2025
),
conditions AS (
    SELECT time_hour, hour(time_hour)::INT AS hour, (isodow(time_hour) - 1)::INT AS dayofweek,
           month(time_hour)::INT AS month, time_hour::DATE AS date,
           (isodow(time_hour) >= 6)::INT AS is_weekend,
           (in_spanish IS TRUE)::INT AS is_holiday,
           weather.* EXCLUDE (time_hour),
           (holiday_date IS NOT NULL)::INT AS is_holiday_new,
           (holiday_scope ILIKE '%city%' IS TRUE)::INT AS is_holiday_city,
           (holiday_scope ILIKE '%catalunya%' IS TRUE)::INT AS is_holiday_catalunya,
           (holiday_scope ILIKE '%spain%' IS TRUE)::INT AS is_holiday_spain,
           holiday_scope, holiday_name,
           CASE 1 WHEN is_holiday_city THEN 'city' WHEN is_holiday_catalunya THEN 'catalunya'
                  WHEN is_holiday_spain THEN 'spain' ELSE 'none' END AS holiday_scope_final,
           (holiday_scope_final <> 'none')::INT AS holiday_any,
           (precipitation > 0 IS TRUE)::INT AS is_rain,
           (precipitation >= 1 IS TRUE)::INT AS is_heavy_rain,
           (wind_speed_10m >= 20 IS TRUE)::INT AS is_windy
    FROM (SELECT time_hour FROM station_hours UNION SELECT time_hour FROM valid_reports)
    LEFT JOIN weather USING (time_hour)
    LEFT JOIN calendar ON holiday_date = time_hour::DATE
),
signal_values AS (
    UNPIVOT (SELECT * REPLACE (obs_count::DOUBLE AS obs_count)
             FROM series LEFT JOIN weather USING (time_hour))
    ON bikes_available_mean, docks_available_mean, obs_count, temperature_2m, relative_humidity_2m,
       precipitation, wind_speed_10m, pressure_msl, lag_1h_bikes, lag_24h_bikes, roll3h_bikes_mean
),
signal_pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y
    FROM signal_values a JOIN signal_values b USING (station_id, time_hour)
),
signal_grid AS (
    SELECT column_a, unnest(names) AS column_b
    FROM (SELECT ['bikes_available_mean', 'docks_available_mean', 'obs_count', 'temperature_2m',
                  'relative_humidity_2m', 'precipitation', 'wind_speed_10m', 'pressure_msl',
                  'lag_1h_bikes', 'lag_24h_bikes', 'roll3h_bikes_mean'] AS names,
                 unnest(names) AS column_a)
),
judged AS (
    SELECT forecast_log.*, y_pred - y_bikes_tplus1 AS error
    FROM forecast_log JOIN series USING (station_id, time_hour)
    WHERE NOT isnan(y_pred) AND y_bikes_tplus1 IS NOT NULL
),
csv_files AS (
    SELECT file_name,
           [[trim(field, '"')
             FOR field IN regexp_extract_all(',' || line, ',(("[^"]*"?)*[^,]*)', 1)]
            FOR line IN string_split(replace(ltrim(csv_text, chr(65279)), chr(13), ''), chr(10))
            IF line <> ''] AS lines,
           lines[1] AS header,
           list_contains(header, 'last_reported') IS TRUE AS has_clock
    FROM status_files
),
csv_lines AS (
    SELECT file_name, line_no,
           numbers[list_position(header, 'station_id')] AS station_id,
           numbers[list_position(header, 'last_reported')] AS last_reported,
           numbers[list_position(header, 'bikes_available')] AS bikes_available,
           numbers[list_position(header, 'docks_available')] AS docks_available,
           numbers[list_position(header, 'mechanical')] AS mechanical,
           numbers[list_position(header, 'ebike')] AS ebike
    FROM (SELECT *, [try_cast(regexp_extract(field, '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT)
                     FOR field IN fields] AS numbers
          FROM (SELECT file_name, header, unnest(lines) AS fields,
                       generate_subscripts(lines, 1) - 1 AS line_no
                FROM csv_files WHERE has_clock))
    WHERE line_no > 0 AND len(fields) = len(header)
),
accepted_lines AS (
    SELECT * FROM csv_lines WHERE station_id IS NOT NULL AND last_reported BETWEEN 0 AND 2147483647
),
feed_elements AS (
    SELECT file_name, parts.kind, parts.stem,
           regexp_extract(parts.stem, '^(.+)_\d{8}T\d{6}Z$', 1) AS source,
           try_strptime(regexp_extract(parts.stem, '^.+_(\d{8}T\d{6})Z$', 1), '%Y%m%dT%H%M%S')
               AS fetched_at,
           try_cast(document ->> 'last_updated' AS BIGINT) AS last_updated,
           unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS position
    FROM (SELECT file_name, try_cast(json_text AS JSON) AS document,
                 json_extract(document, '$.data.stations[*]') AS elements,
                 regexp_extract(file_name, '^station_(status|information)_(.*)\.json$',
                                ['kind', 'stem']) AS parts
          FROM feed_snapshots)
),
archive_arrays AS (
    SELECT response_id, grid_cell,
           unnest(from_json(try_cast(json_text AS JSON) -> 'hourly', '{
               "time": ["VARCHAR"], "temperature_2m": ["DOUBLE"],
               "relative_humidity_2m": ["DOUBLE"], "precipitation": ["DOUBLE"],
               "wind_speed_10m": ["DOUBLE"], "pressure_msl": ["DOUBLE"]}'))
    FROM weather_responses
),
archive_rows AS (
    SELECT response_id, position, grid_cell, try_strptime(time, '%Y-%m-%dT%H:%M') AS time,
           date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M')) AS time_hour,
           temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, pressure_msl
    FROM (SELECT response_id, grid_cell, generate_subscripts(time, 1)::INT AS position,
                 unnest(COLUMNS(* EXCLUDE (response_id, grid_cell)))
          FROM archive_arrays)
    WHERE position IS NOT NULL
),
readings AS (
    SELECT codi_estacio, codi_variable,
           try_strptime(reading ->> 'data', '%Y-%m-%dT%H:%MZ') AS data,
           try_cast(reading ->> 'valor' AS DOUBLE) AS valor,
           reading ->> 'estat' AS codi_estat, reading ->> 'baseHoraria' AS codi_base
    FROM (SELECT codi_estacio, try_cast(variable ->> 'codi' AS BIGINT) AS codi_variable,
                 unnest(json_extract(variable, '$.lectures[*]')) AS reading
          FROM (SELECT codi_estacio,
                       unnest(json_extract(try_cast(json_text AS JSON), '$[*]')) AS variable
                FROM sensor_responses))
    WHERE codi_variable IN (30, 32, 33, 34, 35) AND codi_estat = 'V'
      AND data IS NOT NULL AND isfinite(valor)
),
calendar_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_name,
                 coalesce(try(decode(ics_bytes)),
                          array_to_string([chr(('0x' || byte)::INT)
                                           FOR byte IN regexp_extract_all(hex(ics_bytes), '..')], ''))
                     AS text,
                 string_split(regexp_replace(regexp_replace(text, '[\r\n]+', chr(10), 'g'),
                                             '\n[ \t]', '', 'g'), chr(10)) AS lines
          FROM calendar_files)
),
calendar_events AS (
    SELECT file_name, coalesce(summary, '') AS name,
           try_strptime(replace(regexp_extract(start, '^(\d{4}-\d\d-\d\d$|\d{8})'), '-', ''),
                        '%Y%m%d')::DATE AS date
    FROM (SELECT file_name,
                 arg_max(value, line_no) FILTER (line LIKE 'DTSTART%') AS start,
                 arg_max(value, line_no) FILTER (line LIKE 'SUMMARY%') AS summary
          FROM (SELECT *, regexp_extract(line, ':\s*(.*?)\s*$', 1) AS value,
                       min(line_no) FILTER (line = 'END:VEVENT')
                           OVER (PARTITION BY file_name, opened) AS closed
                FROM (SELECT *, max(line_no) FILTER (line = 'BEGIN:VEVENT')
                                    OVER (PARTITION BY file_name ORDER BY line_no) AS opened
                      FROM calendar_lines))
          WHERE line_no BETWEEN opened AND closed
          GROUP BY file_name, opened)
    WHERE date IS NOT NULL
)
