WITH laps AS (
  SELECT * FROM (SELECT DISTINCT * FROM lap_times)
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
),
d AS (
  SELECT raceId, driverId,
         CASE WHEN lap >= 2 AND lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL
                   AND position IS NOT NULL THEN lag(position) OVER w - position END AS delta
  FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
)
SELECT raceId AS race_id, driverId AS driver_id, count(delta)::BIGINT AS compared,
       coalesce(sum(CASE WHEN delta > 0 THEN delta END), 0)::BIGINT AS gained,
       coalesce(sum(CASE WHEN delta < 0 THEN -delta END), 0)::BIGINT AS lost
FROM d GROUP BY raceId, driverId
