SELECT fetched_at, source,
       CASE WHEN errors IS NULL THEN 'unreadable'
            WHEN failed_source IS NULL THEN 'ok' ELSE 'after_failure' END AS status,
       failed_source, errors ->> failed_source AS error
FROM (SELECT try_strptime(parts.stamp, '%Y%m%dT%H%M%S') AS fetched_at, parts.source, errors,
             unnest(if(len(json_keys(errors)) > 0, json_keys(errors), [NULL])) AS failed_source
      FROM (SELECT try_cast(json_text AS JSON) AS note,
                   CASE WHEN json_type(note) = 'OBJECT' THEN coalesce(note -> 'errors', '{}') END
                       AS errors,
                   regexp_extract(file_name, '^_meta_(.+)_(\d{8}T\d{6})Z\.json$',
                                  ['source', 'stamp']) AS parts
            FROM feed_snapshots))
WHERE fetched_at IS NOT NULL
