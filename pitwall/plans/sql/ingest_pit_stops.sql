WITH stops AS (
  SELECT * FROM (SELECT DISTINCT * FROM pit_stops)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds FROM stops
