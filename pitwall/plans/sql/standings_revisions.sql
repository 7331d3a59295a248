WITH drops AS (
  SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous FROM (SELECT DISTINCT file_date FROM races)
), kept AS (
  SELECT * FROM results
  QUALIFY resultId = min(resultId) OVER (PARTITION BY file_date, raceId, driverId)
), listing AS (
  SELECT DISTINCT ON (raceId) raceId, year FROM races ORDER BY raceId, file_date DESC
), stored AS (  -- the results as stored after each drop
  SELECT DISTINCT ON (d.file_date, k.resultId, k.raceId) d.file_date AS after, k.*
  FROM drops d JOIN kept k ON k.file_date <= d.file_date ORDER BY d.file_date, k.resultId, k.raceId, k.file_date DESC
), figures AS (
  SELECT after, year, driverId, sum(points)::DOUBLE AS points, count(*) FILTER (position = 1) AS wins
  FROM stored JOIN listing USING (raceId) GROUP BY ALL
), standings AS (
  SELECT *, rank() OVER (PARTITION BY after, year ORDER BY points DESC, wins DESC) AS rank FROM figures
), compared AS (
  SELECT k.year, k.driverId, d.file_date, o.points AS op, n.points AS np, o.wins AS ow, n.wins AS nw, o.rank AS ork, n.rank AS nrk
  FROM drops d, (SELECT DISTINCT year, driverId FROM standings) k
  LEFT JOIN standings o ON o.after = d.previous AND o.year = k.year AND o.driverId = k.driverId
  LEFT JOIN standings n ON n.after = d.file_date AND n.year = k.year AND n.driverId = k.driverId
  WHERE left(d.previous, 4)::INT > k.year
)
SELECT year AS race_year, driverId AS driver_id, file_date, op AS old_points, np AS new_points, ow AS old_wins, nw AS new_wins,
       ork AS old_rank, nrk AS new_rank
FROM compared WHERE (op, ow, ork) IS DISTINCT FROM (np, nw, nrk)
