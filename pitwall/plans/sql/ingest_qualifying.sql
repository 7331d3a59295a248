WITH qual AS (
  SELECT * FROM (SELECT DISTINCT * FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, position, q1, q2, q3 FROM qual
