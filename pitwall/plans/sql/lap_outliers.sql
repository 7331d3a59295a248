WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
ranked AS (
  SELECT raceId, milliseconds, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds) AS i,
         count(*) OVER (PARTITION BY raceId) AS n
  FROM laps WHERE milliseconds IS NOT NULL
),
med AS (SELECT raceId, milliseconds AS median_ms FROM ranked WHERE i = ceil(n / 2))
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds,
       l.milliseconds / m.median_ms AS ratio
FROM laps l JOIN med m ON m.raceId = l.raceId
WHERE l.milliseconds > 1.5 * m.median_ms
