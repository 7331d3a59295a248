WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
best AS (SELECT raceId, min(milliseconds) AS best FROM laps GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, min(l.milliseconds) AS milliseconds
FROM laps l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.best
GROUP BY l.raceId, l.driverId
