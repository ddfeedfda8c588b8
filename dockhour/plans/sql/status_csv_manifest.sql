SELECT file_name, CASE WHEN has_clock THEN 'ok' ELSE 'skipped_schema' END AS status,
       greatest(len(lines) - 1, 0) AS n_rows, coalesce(accepted, 0) AS n_accepted,
       CASE WHEN has_clock THEN n_rows - n_accepted ELSE 0 END AS n_rejected
FROM csv_files
LEFT JOIN (SELECT file_name, count(*) AS accepted FROM accepted_lines GROUP BY ALL) USING (file_name)
