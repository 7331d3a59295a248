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
),
cl AS (SELECT c.*, rf.race_year FROM cur c JOIN rf ON rf.raceId = c.raceId WHERE c.position IS NOT NULL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*)::BIGINT AS races, count(*) FILTER (WHERE a.position < b.position)::BIGINT AS a_ahead,
       (count(*) - count(*) FILTER (WHERE a.position < b.position))::BIGINT AS b_ahead
FROM cl a JOIN cl b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
