WITH drops AS (
  SELECT DISTINCT file_date FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
),
rd AS (
  SELECT raceId, date FROM races QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
),
due AS (
  SELECT rd.raceId, (SELECT min(file_date) FROM drops WHERE file_date > strftime(rd.date, '%Y-%m-%d')) AS due
  FROM rd WHERE rd.date IS NOT NULL
),
facts AS (
  SELECT 'results' AS dataset, raceId, file_date FROM results
  UNION ALL SELECT 'pit_stops', raceId, file_date FROM pit_stops
  UNION ALL SELECT 'lap_times', raceId, file_date FROM lap_times
  UNION ALL SELECT 'qualifying', raceId, file_date FROM qualifying
)
SELECT f.dataset, f.file_date, count(*)::BIGINT AS late_rows, count(DISTINCT f.raceId)::BIGINT AS races
FROM facts f JOIN due ON due.raceId = f.raceId
WHERE due.due IS NOT NULL AND f.file_date > due.due
GROUP BY f.dataset, f.file_date
