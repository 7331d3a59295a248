WITH laps AS (
  SELECT raceId, driverId, lap, arg_max(struct_pack(ms := milliseconds), file_date).ms AS ms
  FROM lap_times GROUP BY ALL
), stops AS (
  SELECT raceId, driverId, stop, arg_max(lap, file_date) AS lap FROM pit_stops GROUP BY raceId, driverId, stop
), usual AS (
  SELECT raceId, quantile_disc(ms, 0.5) AS usual FROM laps WHERE ms IS NOT NULL GROUP BY raceId
), staged AS (
  SELECT l.*, 1 + (SELECT count(DISTINCT s.lap) FROM stops s
                   WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
         CASE WHEN ms <= 1.125 * usual THEN ms END AS clean
  FROM laps l LEFT JOIN usual USING (raceId)
)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(clean) AS clean_laps, avg(clean) AS mean_ms,
       CASE WHEN count(clean) > 1 THEN regr_slope(clean, lap) END AS fade_ms
FROM staged GROUP BY ALL
