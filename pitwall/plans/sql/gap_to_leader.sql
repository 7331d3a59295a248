WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
el AS (
  SELECT raceId, driverId, lap,
         sum(coalesce(milliseconds, 0)::BIGINT) OVER (PARTITION BY raceId, driverId ORDER BY lap
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed_ms
  FROM laps
)
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms::BIGINT AS elapsed_ms,
       (elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap))::BIGINT AS gap_ms
FROM el
