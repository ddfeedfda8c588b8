SELECT first_year, count(*) AS n_stations FROM stations GROUP BY first_year
