SELECT hours.*, date, coalesce(COLUMNS('^is_holiday_'), 0), holiday_scope, holiday_name,
       coalesce(holiday_any, 0) AS holiday_any
FROM hours LEFT JOIN conditions USING (time_hour)
