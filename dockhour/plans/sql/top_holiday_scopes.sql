SELECT row_number() OVER (ORDER BY count(*) DESC, holiday_scope NULLS LAST)::INT AS rank,
       holiday_scope, count(*) AS n_rows
FROM hours LEFT JOIN conditions USING (time_hour)
GROUP BY holiday_scope
QUALIFY rank <= 30
