WITH kept AS (
  SELECT * FROM results
  QUALIFY resultId = min(resultId) OVER (PARTITION BY file_date, raceId, driverId)
), stored AS (  -- scored when a drop's own snapshots list race, driver and team; never removed
  SELECT DISTINCT ON (k.driverId, k.raceId) k.driverId, k.raceId, k.position, trunc(k.points)::INT AS points
  FROM kept k
  SEMI JOIN races ra ON ra.raceId = k.raceId AND ra.file_date = k.file_date
  SEMI JOIN drivers d ON d.driverId = k.driverId AND d.file_date = k.file_date
  SEMI JOIN constructors c ON c.constructorId = k.constructorId AND c.file_date = k.file_date
  WHERE k.position <= 10 ORDER BY k.driverId, k.raceId, k.file_date DESC
), versions AS (
  SELECT DISTINCT ON (resultId, raceId) * FROM kept ORDER BY resultId, raceId, file_date DESC
), current_results AS (
  SELECT DISTINCT ON (driverId, raceId) * FROM versions ORDER BY driverId, raceId, file_date DESC, resultId
), correct AS (
  SELECT driverId, raceId, position, trunc(points)::INT AS points FROM current_results
  WHERE position <= 10 AND raceId IN (SELECT raceId FROM races) AND driverId IN (SELECT driverId FROM drivers)
    AND constructorId IN (SELECT constructorId FROM constructors)
)
SELECT driverId AS driver_id, raceId AS race_id,
       CASE WHEN s.position IS NULL THEN 'added' WHEN c.position IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.position AS old_position, c.position AS new_position, s.points AS old_points, c.points AS new_points
FROM stored s FULL JOIN correct c USING (driverId, raceId)
WHERE (s.position, s.points) IS DISTINCT FROM (c.position, c.points)
