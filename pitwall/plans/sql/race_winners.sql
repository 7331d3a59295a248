WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), rf AS (
  SELECT raceId, year AS race_year, date AS race_date, circuitId AS circuit_id FROM races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)
SELECT c.raceId AS race_id, rf.race_year, rf.race_date, rf.circuit_id, c.driverId AS driver_id,
       c.constructorId AS constructor_id, c.points
FROM cur c LEFT JOIN rf ON rf.raceId = c.raceId
WHERE c.position = 1
