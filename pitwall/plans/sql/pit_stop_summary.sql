WITH stops AS (
  SELECT * FROM (SELECT DISTINCT * FROM pit_stops)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*)::BIGINT AS stops, sum(milliseconds)::BIGINT AS total_ms,
       min(milliseconds) AS fastest_ms, max(lap) AS last_lap
FROM stops GROUP BY raceId, driverId
