WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
per AS (SELECT raceId, driverId, count(*) AS n, sum(milliseconds)::BIGINT AS lap_ms FROM laps GROUP BY raceId, driverId)
SELECT c.raceId AS race_id, c.driverId AS driver_id, c.laps AS result_laps, coalesce(p.n, 0)::BIGINT AS lap_rows,
       c.milliseconds AS result_ms, p.lap_ms
FROM cur c LEFT JOIN per p ON p.raceId = c.raceId AND p.driverId = c.driverId
WHERE c.laps <> coalesce(p.n, 0) OR (c.milliseconds IS NOT NULL AND c.milliseconds::BIGINT IS DISTINCT FROM p.lap_ms)
