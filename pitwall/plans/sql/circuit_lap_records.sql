WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), rf AS (
  SELECT raceId, year AS race_year, date AS race_date, circuitId AS circuit_id FROM races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
),
lr AS (SELECT l.*, rf.race_year, rf.circuit_id FROM laps l JOIN rf ON rf.raceId = l.raceId),
rec AS (SELECT circuit_id, min(milliseconds) AS rec FROM lr GROUP BY circuit_id)
SELECT lr.circuit_id, lr.raceId AS race_id, lr.race_year, lr.driverId AS driver_id, min(lr.lap) AS lap,
       min(lr.milliseconds) AS milliseconds
FROM lr JOIN rec ON rec.circuit_id = lr.circuit_id AND lr.milliseconds = rec.rec
GROUP BY lr.circuit_id, lr.raceId, lr.race_year, lr.driverId
