WITH laps AS (
  SELECT raceId, driverId, lap, arg_max(struct_pack(ms := milliseconds, pos := position), file_date) AS x FROM lap_times GROUP BY ALL
), elapsed AS (
  SELECT l.raceId, l.driverId, l.lap, sum(b.x.ms) AS ms
  FROM laps l JOIN laps b ON b.raceId = l.raceId AND b.driverId = l.driverId AND b.lap BETWEEN 1 AND l.lap
  WHERE l.lap >= 1 GROUP BY ALL HAVING count(b.x.ms) = l.lap
), close AS (
  SELECT a.raceId, a.driverId AS a, b.driverId AS b, a.lap, abs(a.ms - b.ms) AS gap, CASE WHEN a.ms <= b.ms THEN a.driverId ELSE b.driverId END AS ahead
  FROM elapsed a JOIN elapsed b ON a.raceId = b.raceId AND a.lap = b.lap AND a.driverId < b.driverId
  WHERE abs(a.ms - b.ms) <= 1000
), firsts AS (
  SELECT raceId, a, b, lap AS first_lap FROM close c ANTI JOIN (SELECT raceId, a, b, lap + 1 AS lap FROM close) USING (raceId, a, b, lap)
), lasts AS (
  SELECT raceId, a, b, lap AS last_lap FROM close c ANTI JOIN (SELECT raceId, a, b, lap - 1 AS lap FROM close) USING (raceId, a, b, lap)
), battles AS (
  SELECT raceId, a, b, first_lap, min(last_lap) AS last_lap
  FROM firsts JOIN lasts USING (raceId, a, b) WHERE last_lap >= first_lap GROUP BY ALL HAVING min(last_lap) - first_lap >= 2
)
SELECT t.raceId AS race_id, t.a AS driver_a, t.b AS driver_b, first_lap, last_lap, avg(c.gap) AS mean_gap_ms,
       count(*) FILTER (WHERE c.lap > first_lap AND p.ahead <> c.ahead) AS swaps, arg_max(c.ahead, c.lap) AS ahead_at_end
FROM battles t JOIN close c ON c.raceId = t.raceId AND c.a = t.a AND c.b = t.b AND c.lap BETWEEN first_lap AND last_lap
LEFT JOIN close p ON p.raceId = t.raceId AND p.a = t.a AND p.b = t.b AND p.lap = c.lap - 1
GROUP BY ALL
