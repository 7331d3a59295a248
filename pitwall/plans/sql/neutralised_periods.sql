WITH laps AS (
  SELECT raceId, driverId, lap, arg_max(struct_pack(ms := milliseconds), file_date).ms AS ms
  FROM lap_times GROUP BY ALL
), stops AS (
  SELECT raceId, driverId, stop, arg_max(lap, file_date) AS lap FROM pit_stops GROUP BY raceId, driverId, stop
), field AS (
  SELECT raceId, lap, quantile_disc(ms, 0.5) AS ms FROM laps WHERE ms IS NOT NULL GROUP BY ALL
), slow AS (
  SELECT f.raceId, f.lap, f.ms, r.ms AS usual
  FROM field f JOIN (SELECT raceId, quantile_disc(ms, 0.5) AS ms FROM field GROUP BY raceId) r USING (raceId)
  WHERE f.ms > 1.125 * r.ms
), starts AS (
  SELECT s.raceId, s.lap FROM slow s WHERE NOT EXISTS (FROM slow b WHERE b.raceId = s.raceId AND b.lap = s.lap - 1)
), runs AS (
  SELECT s.*, (SELECT max(b.lap) FROM starts b WHERE b.raceId = s.raceId AND b.lap <= s.lap) AS first_lap FROM slow s
), periods AS (
  SELECT raceId, first_lap, max(lap) AS last_lap, avg(ms) / any_value(usual) AS slowdown FROM runs GROUP BY ALL
)
SELECT raceId AS race_id, first_lap, last_lap, slowdown,
       (SELECT count(*) FROM stops s WHERE s.raceId = p.raceId AND s.lap BETWEEN first_lap AND last_lap) AS stops
FROM periods p
