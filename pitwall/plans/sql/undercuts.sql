WITH laps AS (
  SELECT raceId, driverId, lap, arg_max(struct_pack(ms := milliseconds, pos := position), file_date) AS x FROM lap_times GROUP BY ALL
), elapsed AS (
  SELECT l.raceId, l.driverId, l.lap, sum(b.x.ms) AS ms
  FROM laps l JOIN laps b ON b.raceId = l.raceId AND b.driverId = l.driverId AND b.lap BETWEEN 1 AND l.lap
  WHERE l.lap >= 1 GROUP BY ALL HAVING count(b.x.ms) = l.lap
), stops AS (
  SELECT DISTINCT raceId, driverId, lap
  FROM (SELECT raceId, driverId, stop, arg_max(lap, file_date) AS lap FROM pit_stops GROUP BY raceId, driverId, stop)
), pairs AS (
  SELECT a.raceId, a.driverId AS a, d.driverId AS d, a.lap AS p, d.lap AS q
  FROM stops a JOIN stops d ON a.raceId = d.raceId AND a.driverId <> d.driverId AND d.lap > a.lap AND d.lap <= a.lap + 5
), alone AS (
  SELECT * FROM pairs x WHERE NOT EXISTS (
    FROM stops s WHERE s.raceId = x.raceId AND s.lap BETWEEN x.p AND x.q + 1
      AND (s.driverId = x.a AND s.lap <> x.p OR s.driverId = x.d AND s.lap <> x.q))
)
SELECT x.raceId AS race_id, x.a AS attacker_id, x.d AS defender_id, p AS attacker_lap, q AS defender_lap,
       a1.ms - d1.ms AS gap_before_ms, a2.ms - d2.ms AS gap_after_ms, a2.ms < d2.ms AS gained
FROM alone x
JOIN elapsed a1 ON a1.raceId = x.raceId AND a1.driverId = x.a AND a1.lap = p - 1
JOIN elapsed d1 ON d1.raceId = x.raceId AND d1.driverId = x.d AND d1.lap = p - 1
JOIN elapsed a2 ON a2.raceId = x.raceId AND a2.driverId = x.a AND a2.lap = q + 1
JOIN elapsed d2 ON d2.raceId = x.raceId AND d2.driverId = x.d AND d2.lap = q + 1
WHERE a1.ms - d1.ms BETWEEN 1 AND 3000
