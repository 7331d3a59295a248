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
), df AS (
  SELECT driverId, nationality, dob FROM drivers
  QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) = 1
),
w AS (
  SELECT c.raceId AS race_id, c.driverId AS driver_id, rf.race_date, df.dob,
         (rf.race_date - df.dob)::INT AS age_days
  FROM cur c JOIN rf ON rf.raceId = c.raceId JOIN df ON df.driverId = c.driverId
  WHERE c.position = 1 AND rf.race_date IS NOT NULL AND df.dob IS NOT NULL
)
SELECT * FROM (SELECT *, (rank() OVER (ORDER BY age_days))::INT AS age_rank FROM w) WHERE age_rank <= 10
