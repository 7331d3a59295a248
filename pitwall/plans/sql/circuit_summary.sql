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
), cf AS (
  SELECT circuitId, name, country FROM circuits
  QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1
),
agg AS (
  SELECT rf.circuit_id, count(DISTINCT c.raceId)::BIGINT AS races, min(rf.race_year) AS first_season,
         max(rf.race_year) AS last_season,
         count(DISTINCT CASE WHEN c.position = 1 THEN c.driverId END)::BIGINT AS winners
  FROM cur c JOIN rf ON rf.raceId = c.raceId GROUP BY rf.circuit_id
)
SELECT agg.circuit_id, cf.name, cf.country, races, first_season, last_season, winners
FROM agg LEFT JOIN cf ON cf.circuitId = agg.circuit_id
