SELECT CASE grouping(codi_estacio, codi_variable) WHEN 1 THEN 'site' WHEN 2 THEN 'variable'
                                                  ELSE 'total' END AS level,
       coalesce(codi_estacio, codi_variable::VARCHAR, 'total') AS member, count(*) AS n_readings,
       count(DISTINCT codi_estacio) AS n_sites, count(DISTINCT codi_variable) AS n_variables,
       min(data) AS first_time, max(data) AS last_time
FROM readings
GROUP BY GROUPING SETS ((codi_estacio), (codi_variable), ())
