SELECT * FROM archive_rows
