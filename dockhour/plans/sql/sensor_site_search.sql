SELECT *
FROM (SELECT DISTINCT name AS column_name, value
      FROM (UNPIVOT sensor_sites ON nom_municipi, nom_comarca)
      WHERE value ILIKE '%quelmir%')
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value) <= 50
