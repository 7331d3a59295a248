WITH res_drop AS (
  SELECT * FROM (SELECT DISTINCT * FROM results)
  QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1
)
SELECT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id, r.file_date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.raceId AND ra.file_date = r.file_date) THEN 'race'
       WHEN NOT EXISTS (SELECT 1 FROM races ra JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = ra.file_date
                        WHERE ra.raceId = r.raceId AND ra.file_date = r.file_date) THEN 'circuit'
       WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId AND d.file_date = r.file_date) THEN 'driver'
       WHEN NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = r.constructorId AND c.file_date = r.file_date) THEN 'constructor'
  END AS missing
FROM res_drop r
WHERE missing IS NOT NULL
