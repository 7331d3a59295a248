WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
),
rf AS (
  SELECT raceId, year AS race_year, date AS race_date FROM races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
),
per_race AS (
  SELECT rf.race_year, c.driverId AS driver_id, rf.race_date, c.raceId AS race_id, sum(c.points::DOUBLE) AS pts
  FROM cur c JOIN rf ON rf.raceId = c.raceId
  WHERE rf.race_date IS NOT NULL
  GROUP BY rf.race_year, c.driverId, rf.race_date, c.raceId
),
running AS (
  SELECT *, sum(pts) OVER (PARTITION BY race_year, driver_id ORDER BY race_date, race_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date
  FROM per_race
)
SELECT race_year, driver_id, list(points_to_date ORDER BY race_date, race_id) AS points,
       count(*)::BIGINT AS races
FROM running GROUP BY race_year, driver_id
