SELECT panel.*, n_distinct_hours AS station_rows, coverage_ratio,
       (station_rows >= 10000)::INT AS in_bi_view,
       (station_rows >= 20000 AND coverage_ratio >= 0.9)::INT AS in_ml_view
FROM panel JOIN stations USING (station_id)
