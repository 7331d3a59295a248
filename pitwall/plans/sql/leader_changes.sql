WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
),
cur AS (
  SELECT * FROM res_drop
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), rf AS (
  SELECT raceId, year AS race_year, date AS race_date, circuitId AS circuit_id FROM races
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1
), sbr AS (
  SELECT rf.race_year, c.raceId AS race_id, c.driverId AS driver_id, rf.race_date,
         sum(c.points::DOUBLE) OVER w AS points_to_date,
         count(*) FILTER (WHERE c.position = 1) OVER w AS wins_to_date
  FROM cur c JOIN rf ON rf.raceId = c.raceId
  WHERE rf.race_date IS NOT NULL
  WINDOW w AS (PARTITION BY rf.race_year, c.driverId ORDER BY rf.race_date, c.raceId
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
race_list AS (SELECT DISTINCT race_year, race_id, race_date FROM sbr),
latest AS (
  SELECT r.race_year, r.race_id, r.race_date, s.driver_id, s.points_to_date, s.wins_to_date
  FROM race_list r JOIN sbr s ON s.race_year = r.race_year
   AND (s.race_date < r.race_date OR (s.race_date = r.race_date AND s.race_id <= r.race_id))
  QUALIFY row_number() OVER (PARTITION BY r.race_id, s.driver_id ORDER BY s.race_date DESC, s.race_id DESC) = 1
),
leader AS (
  SELECT race_year, race_id, race_date, driver_id AS leader, points_to_date
  FROM latest
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY points_to_date DESC, wins_to_date DESC, driver_id) = 1
),
seq AS (
  SELECT *, lag(leader) OVER (PARTITION BY race_year ORDER BY race_date, race_id) AS prev,
         row_number() OVER (PARTITION BY race_year ORDER BY race_date DESC, race_id DESC) AS from_end
  FROM leader
)
SELECT race_year, count(*)::BIGINT AS races,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> leader)::BIGINT AS leader_changes,
       max(CASE WHEN from_end = 1 THEN leader END) AS final_leader,
       max(CASE WHEN from_end = 1 THEN points_to_date END) AS final_points
FROM seq GROUP BY race_year
