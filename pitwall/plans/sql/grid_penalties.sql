WITH qual AS (
  SELECT * FROM (SELECT DISTINCT * FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
), res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
)
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.position AS qualifying_position, c.grid,
       (c.grid - q.position)::INT AS places
FROM qual q JOIN cur c ON c.raceId = q.raceId AND c.driverId = q.driverId
WHERE c.grid > 0 AND q.position IS NOT NULL AND c.grid <> q.position
