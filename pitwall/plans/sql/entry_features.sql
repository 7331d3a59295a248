WITH kept AS (
  SELECT * FROM results
  QUALIFY resultId = min(resultId) OVER (PARTITION BY file_date, raceId, driverId)
), current_results AS (
  SELECT DISTINCT ON (resultId, raceId) * FROM kept ORDER BY resultId, raceId, file_date DESC
), listing AS (
  SELECT DISTINCT ON (raceId) raceId, year, date, circuitId FROM races ORDER BY raceId, file_date DESC
), r AS (
  SELECT c.*, l.year, l.circuitId, row(l.date, c.raceId) AS at FROM current_results c JOIN listing l USING (raceId)
), recent AS (
  SELECT r.resultId, r.raceId, avg(o.positionOrder) AS recent_finish, count(*) FILTER (o.position IS NULL) AS recent_unclassified
  FROM r, LATERAL (SELECT b.positionOrder, b.position FROM r b WHERE b.driverId = r.driverId AND b.at < r.at
                   ORDER BY b.at DESC, b.resultId DESC LIMIT 5) o
  GROUP BY ALL
)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.constructorId AS constructor_id,
       r.year AS race_year, r.grid, r.position,
       (SELECT count(*) FROM r b WHERE b.driverId = r.driverId AND b.at < r.at) AS starts,
       n.recent_finish, coalesce(n.recent_unclassified, 0) AS recent_unclassified,
       (SELECT count(*) FROM r b WHERE b.driverId = r.driverId AND b.circuitId = r.circuitId AND b.at < r.at) AS circuit_starts,
       (SELECT min(b.position) FROM r b WHERE b.driverId = r.driverId AND b.circuitId = r.circuitId AND b.at < r.at) AS circuit_best,
       (SELECT coalesce(sum(b.points), 0) FROM r b WHERE b.driverId = r.driverId AND b.year = r.year AND b.at < r.at) AS season_points,
       (SELECT coalesce(sum(b.points), 0) FROM r b WHERE b.constructorId = r.constructorId AND b.year = r.year AND b.at < r.at) AS team_points
FROM r LEFT JOIN recent n ON n.resultId = r.resultId AND n.raceId = r.raceId
