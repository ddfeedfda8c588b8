SELECT * FROM sensor_sites WHERE codi_estacio IN ('X2', 'X4', 'X8', 'D5')
