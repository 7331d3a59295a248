WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
), rf AS (
  SELECT raceId, year AS race_year, date AS race_date, circuitId AS circuit_id FROM races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
)
SELECT rf.race_year, l.driverId AS driver_id, count(*)::BIGINT AS laps_led, count(DISTINCT l.raceId)::BIGINT AS races_led
FROM laps l JOIN rf ON rf.raceId = l.raceId
WHERE l.position = 1
GROUP BY rf.race_year, l.driverId
