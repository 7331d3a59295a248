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
), df AS (
  SELECT driverId, nationality, dob FROM drivers
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
)
SELECT rf.race_year, df.nationality,
       (CASE grouping(rf.race_year, df.nationality) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       sum(c.points::DOUBLE) AS points, count(*)::BIGINT AS results
FROM cur c JOIN rf ON rf.raceId = c.raceId LEFT JOIN df ON df.driverId = c.driverId
GROUP BY ROLLUP (rf.race_year, df.nationality)
