WITH last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
),
re AS (SELECT * FROM results WHERE file_date = (SELECT d FROM last_drop)),
tagged AS (
  SELECT *, row_number() OVER (PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position,
             positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
             fastestLapSpeed, statusId, file_date) AS copy_no,
         min(resultId) OVER (PARTITION BY raceId, driverId) AS lowest
  FROM re
)
SELECT * FROM (
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date,
  CASE WHEN copy_no > 1 THEN 'repeat'
       WHEN resultId > lowest THEN 'second_result'
       WHEN raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE file_date = (SELECT d FROM last_drop) AND raceId IS NOT NULL) THEN 'unknown_race'
       WHEN driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE file_date = (SELECT d FROM last_drop) AND driverId IS NOT NULL) THEN 'unknown_driver'
       WHEN constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE file_date = (SELECT d FROM last_drop) AND constructorId IS NOT NULL) THEN 'unknown_constructor'
  END AS reason
FROM tagged
) WHERE reason IS NOT NULL
