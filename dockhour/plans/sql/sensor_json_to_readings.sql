SELECT *, CASE codi_variable WHEN 30 THEN 'Vel. viento' WHEN 32 THEN 'Temperatura'
                             WHEN 33 THEN 'Humedad relativa' WHEN 34 THEN 'Precipitación'
                             WHEN 35 THEN 'Presión' END AS nom_variable
FROM readings
