WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
batch AS (
  SELECT r.file_date, r.raceId AS race_id, r.driverId AS driver_id, r.position,
         trunc(r.points)::INT AS points, (11 - r.position)::INT AS calculated_points,
         ra.year AS race_year, c.name AS team_name, (struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname')) AS driver_name
  FROM res_drop r
  JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors c ON c.constructorId = r.constructorId AND c.file_date = r.file_date
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  WHERE r.position <= 10
),
first_b AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1),
last_b AS (SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1),
crr AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points
  FROM first_b f JOIN last_b l USING (driver_id, race_id)
)
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points FROM crr
