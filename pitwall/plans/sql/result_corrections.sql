WITH d AS (SELECT DISTINCT * FROM results),
drops AS (
  SELECT resultId, file_date, lag(file_date) OVER (PARTITION BY resultId ORDER BY file_date) AS previous_file_date
  FROM (SELECT DISTINCT resultId, file_date FROM d)
),
j AS (
  SELECT n.resultId AS result_id, n.raceId AS race_id, n.driverId AS driver_id, dr.previous_file_date,
         n.file_date, o.position AS old_position, n.position AS new_position, o.points AS old_points,
         n.points AS new_points, o.positionText AS old_position_text, n.positionText AS new_position_text,
         concat_ws(',', CASE WHEN n.resultId IS DISTINCT FROM o.resultId THEN 'resultId' END, CASE WHEN n.raceId IS DISTINCT FROM o.raceId THEN 'raceId' END, CASE WHEN n.driverId IS DISTINCT FROM o.driverId THEN 'driverId' END, CASE WHEN n.constructorId IS DISTINCT FROM o.constructorId THEN 'constructorId' END, CASE WHEN n.number IS DISTINCT FROM o.number THEN 'number' END, CASE WHEN n.grid IS DISTINCT FROM o.grid THEN 'grid' END, CASE WHEN n.position IS DISTINCT FROM o.position THEN 'position' END, CASE WHEN n.positionText IS DISTINCT FROM o.positionText THEN 'positionText' END, CASE WHEN n.positionOrder IS DISTINCT FROM o.positionOrder THEN 'positionOrder' END, CASE WHEN n.points IS DISTINCT FROM o.points THEN 'points' END, CASE WHEN n.laps IS DISTINCT FROM o.laps THEN 'laps' END, CASE WHEN n.time IS DISTINCT FROM o.time THEN 'time' END, CASE WHEN n.milliseconds IS DISTINCT FROM o.milliseconds THEN 'milliseconds' END, CASE WHEN n.fastestLap IS DISTINCT FROM o.fastestLap THEN 'fastestLap' END, CASE WHEN n.rank IS DISTINCT FROM o.rank THEN 'rank' END, CASE WHEN n.fastestLapTime IS DISTINCT FROM o.fastestLapTime THEN 'fastestLapTime' END, CASE WHEN n.fastestLapSpeed IS DISTINCT FROM o.fastestLapSpeed THEN 'fastestLapSpeed' END, CASE WHEN n.statusId IS DISTINCT FROM o.statusId THEN 'statusId' END) AS changed_columns
  FROM d n JOIN drops dr ON dr.resultId = n.resultId AND dr.file_date = n.file_date
  JOIN d o ON o.resultId = n.resultId AND o.file_date = dr.previous_file_date
)
SELECT * FROM j WHERE changed_columns <> ''
