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
), sbr AS (
  SELECT rf.race_year, c.raceId AS race_id, c.driverId AS driver_id, rf.race_date,
         sum(c.points::DOUBLE) OVER w AS points_to_date,
         count(*) FILTER (WHERE c.position = 1) OVER w AS wins_to_date
  FROM cur c JOIN rf ON rf.raceId = c.raceId
  WHERE rf.race_date IS NOT NULL
  WINDOW w AS (PARTITION BY rf.race_year, c.driverId ORDER BY rf.race_date, c.raceId
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT race_year, race_id, driver_id, points_to_date, wins_to_date::BIGINT AS wins_to_date FROM sbr
