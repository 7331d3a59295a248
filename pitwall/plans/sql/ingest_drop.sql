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
)
SELECT * FROM (
  SELECT 'circuits' AS dataset, (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM last_drop)) AS input_rows,
         (SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM last_drop)) AS stored_rows
  UNION ALL SELECT 'races', (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM last_drop)),
         (SELECT count(*) FROM races WHERE file_date = (SELECT d FROM last_drop))
  UNION ALL SELECT 'constructors', (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM last_drop)),
         (SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM last_drop))
  UNION ALL SELECT 'drivers', (SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM last_drop)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers WHERE file_date = (SELECT d FROM last_drop)))
  UNION ALL SELECT 'results', (SELECT count(*) FROM results WHERE file_date = (SELECT d FROM last_drop)), (SELECT count(*) FROM cur)
  UNION ALL SELECT 'pit_stops', (SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM last_drop)), (SELECT count(*) FROM stops)
  UNION ALL SELECT 'lap_times', (SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM last_drop)), (SELECT count(*) FROM laps)
  UNION ALL SELECT 'qualifying', (SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM last_drop)), (SELECT count(*) FROM qual)
)
