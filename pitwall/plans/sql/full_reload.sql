WITH last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
), res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), stops AS (
  SELECT * FROM (SELECT DISTINCT * FROM pit_stops)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
), laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), qual AS (
  SELECT * FROM (SELECT DISTINCT * FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
),

rr_batch AS (
  SELECT r.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
         CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN ra.date + ra.time::TIME END AS race_date,
         c.location AS circuit_location, (struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname')) AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, co.name AS team, r.grid, r.fastestLap AS fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM res_drop r
  JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN (SELECT DISTINCT * FROM drivers) d ON d.driverId = r.driverId AND d.file_date = r.file_date
  JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
),
rr AS (
  SELECT * FROM rr_batch
  QUALIFY driver_name IS NULL OR file_date = max(file_date) OVER (PARTITION BY race_id, driver_name)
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
SELECT * FROM (
  SELECT 'circuits' AS table_name, (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM last_drop)) AS row_count
  UNION ALL SELECT 'races', (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM last_drop))
  UNION ALL SELECT 'constructors', (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM last_drop))
  UNION ALL SELECT 'drivers', (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT d FROM last_drop)))
  UNION ALL SELECT 'results', (SELECT count(*) FROM cur)
  UNION ALL SELECT 'pit_stops', (SELECT count(*) FROM stops)
  UNION ALL SELECT 'lap_times', (SELECT count(*) FROM laps)
  UNION ALL SELECT 'qualifying', (SELECT count(*) FROM qual)
  UNION ALL SELECT 'race_results', (SELECT count(*) FROM rr)
  UNION ALL SELECT 'driver_standings', (SELECT count(*) FROM (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM rr))
  UNION ALL SELECT 'constructor_standings', (SELECT count(*) FROM (SELECT DISTINCT race_year, team FROM rr))
  UNION ALL SELECT 'calculated_race_results', (SELECT count(*) FROM crr)
)
