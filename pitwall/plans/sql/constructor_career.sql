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
SELECT c.constructorId AS constructor_id, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE position = 1)::BIGINT AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3)::BIGINT AS podiums,
       sum(points::DOUBLE) AS points, count(DISTINCT c.driverId)::BIGINT AS drivers,
       count(DISTINCT rf.race_year)::BIGINT AS seasons
FROM cur c LEFT JOIN rf ON rf.raceId = c.raceId
GROUP BY c.constructorId
