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
)
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number,
       driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date
FROM rr
WHERE race_year IN (SELECT race_year FROM rr WHERE file_date = (SELECT d FROM last_drop) AND race_year IS NOT NULL)
