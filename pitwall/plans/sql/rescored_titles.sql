WITH cur AS (
  FROM (FROM (SELECT DISTINCT * FROM results) QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1)
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), listed AS (
  SELECT raceId, arg_max(year, file_date) AS race_year FROM races GROUP BY raceId
), systems(system, worth) AS (
  VALUES ('score', [10, 9, 8, 7, 6, 5, 4, 3, 2, 1]), ('top_ten', [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]), ('top_six', [9, 6, 4, 3, 2, 1])
), totals AS (
  SELECT race_year, system, driverId, sum(CASE WHEN position >= 1 THEN coalesce(worth[position], 0) ELSE 0 END)::DOUBLE AS points,
         sum(points::DOUBLE) AS delivered, count(*) FILTER (WHERE position = 1) AS wins
  FROM cur JOIN listed USING (raceId), systems GROUP BY ALL
)
SELECT race_year, system, driverId AS driver_id, points,
       rank() OVER (PARTITION BY race_year, system ORDER BY points DESC, wins DESC) AS rank,
       rank() OVER (PARTITION BY race_year, system ORDER BY delivered DESC, wins DESC) AS delivered_rank
FROM totals
