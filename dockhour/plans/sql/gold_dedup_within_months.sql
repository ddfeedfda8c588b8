SELECT * FROM first_rows_per_month
