SELECT * EXCLUDE (n_days) RENAME (expected_hours AS expected_hours_local),
       date_diff('hour', min(min_time) OVER (), max(max_time) OVER ()) + 1 AS expected_hours_global,
       n_distinct_hours / expected_hours_global AS coverage_ratio_global,
       CASE WHEN n_rows < 1000 THEN 'noise_very_sparse'
            WHEN first_year >= 2024 THEN 'new_station'
            WHEN least(coverage_ratio, coverage_ratio_global) >= 0.9 THEN 'full_coverage'
            ELSE 'sparse_or_gappy' END AS coverage_tag
FROM stations
