SELECT *, CASE WHEN n_rows < 1000 THEN 'noise_very_sparse'
               WHEN first_year >= 2024 AND n_rows < 20000 THEN 'new_station'
               WHEN n_rows < 20000 OR coverage_ratio < 0.9 THEN 'sparse_or_gappy'
               ELSE 'full_coverage' END AS coverage_tag
FROM stations
