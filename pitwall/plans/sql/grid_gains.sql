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
SELECT rf.race_year, c.driverId AS driver_id, count(*)::BIGINT AS counted,
       sum(c.grid - c.position)::BIGINT AS total_gain, sum(c.grid - c.position) / count(*) AS avg_gain
FROM cur c JOIN rf ON rf.raceId = c.raceId
WHERE c.grid > 0 AND c.position IS NOT NULL
GROUP BY rf.race_year, c.driverId
