WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*)::BIGINT AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms, sum(milliseconds)::BIGINT AS total_ms
FROM laps GROUP BY raceId, driverId
