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
SELECT rf.race_year, count(DISTINCT c.raceId)::BIGINT AS races, count(DISTINCT c.driverId)::BIGINT AS drivers,
       count(DISTINCT c.constructorId)::BIGINT AS constructors,
       count(DISTINCT CASE WHEN c.position = 1 THEN c.driverId END)::BIGINT AS winners,
       sum(c.points::DOUBLE) AS points
FROM cur c JOIN rf ON rf.raceId = c.raceId
GROUP BY rf.race_year
