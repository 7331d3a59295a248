WITH last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
),
c AS (SELECT * FROM circuits WHERE file_date = (SELECT d FROM last_drop)),
ra AS (SELECT * FROM races WHERE file_date = (SELECT d FROM last_drop)),
co AS (SELECT * FROM constructors WHERE file_date = (SELECT d FROM last_drop)),
dr AS (SELECT * FROM drivers WHERE file_date = (SELECT d FROM last_drop)),
re AS (SELECT * FROM results WHERE file_date = (SELECT d FROM last_drop)),
ps AS (SELECT * FROM pit_stops WHERE file_date = (SELECT d FROM last_drop)),
lt AS (SELECT * FROM lap_times WHERE file_date = (SELECT d FROM last_drop)),
qu AS (SELECT * FROM qualifying WHERE file_date = (SELECT d FROM last_drop)),
counts AS (
  SELECT 'circuits' AS dataset, (SELECT count(*) FROM c) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS dn,
         (SELECT count(*) FROM (SELECT DISTINCT circuitId FROM c)) AS kn, (SELECT count(*) FROM c WHERE circuitId IS NULL) AS nk
  UNION ALL SELECT 'races', (SELECT count(*) FROM ra), (SELECT count(*) FROM (SELECT DISTINCT * FROM ra)),
         (SELECT count(*) FROM (SELECT DISTINCT raceId FROM ra)), (SELECT count(*) FROM ra WHERE raceId IS NULL)
  UNION ALL SELECT 'constructors', (SELECT count(*) FROM co), (SELECT count(*) FROM (SELECT DISTINCT * FROM co)),
         (SELECT count(*) FROM (SELECT DISTINCT constructorId FROM co)), (SELECT count(*) FROM co WHERE constructorId IS NULL)
  UNION ALL SELECT 'drivers', (SELECT count(*) FROM dr), (SELECT count(*) FROM (SELECT DISTINCT * FROM dr)),
         (SELECT count(*) FROM (SELECT DISTINCT driverId FROM dr)), (SELECT count(*) FROM dr WHERE driverId IS NULL)
  UNION ALL SELECT 'results', (SELECT count(*) FROM re), (SELECT count(*) FROM (SELECT DISTINCT * FROM re)),
         (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM re)), (SELECT count(*) FROM re WHERE raceId IS NULL OR driverId IS NULL)
  UNION ALL SELECT 'qualifying', (SELECT count(*) FROM qu), (SELECT count(*) FROM (SELECT DISTINCT * FROM qu)),
         (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId FROM qu)), (SELECT count(*) FROM qu WHERE raceId IS NULL OR driverId IS NULL)
  UNION ALL SELECT 'pit_stops', (SELECT count(*) FROM ps), (SELECT count(*) FROM (SELECT DISTINCT * FROM ps)),
         (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM ps)), (SELECT count(*) FROM ps WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL)
  UNION ALL SELECT 'lap_times', (SELECT count(*) FROM lt), (SELECT count(*) FROM (SELECT DISTINCT * FROM lt)),
         (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lt)), (SELECT count(*) FROM lt WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL)
),
rules AS (
  SELECT dataset, 'repeat' AS rule, n - dn AS bad_rows FROM counts
  UNION ALL SELECT dataset, 'second_key', dn - kn FROM counts
  UNION ALL SELECT dataset, 'null_key', nk FROM counts
  UNION ALL SELECT 'results', 'unknown_race', (SELECT count(*) FROM re WHERE raceId NOT IN (SELECT raceId FROM ra WHERE raceId IS NOT NULL) OR raceId IS NULL)
  UNION ALL SELECT 'pit_stops', 'unknown_race', (SELECT count(*) FROM ps WHERE raceId NOT IN (SELECT raceId FROM ra WHERE raceId IS NOT NULL) OR raceId IS NULL)
  UNION ALL SELECT 'lap_times', 'unknown_race', (SELECT count(*) FROM lt WHERE raceId NOT IN (SELECT raceId FROM ra WHERE raceId IS NOT NULL) OR raceId IS NULL)
  UNION ALL SELECT 'qualifying', 'unknown_race', (SELECT count(*) FROM qu WHERE raceId NOT IN (SELECT raceId FROM ra WHERE raceId IS NOT NULL) OR raceId IS NULL)
  UNION ALL SELECT 'results', 'unknown_driver', (SELECT count(*) FROM re WHERE driverId NOT IN (SELECT driverId FROM dr WHERE driverId IS NOT NULL) OR driverId IS NULL)
  UNION ALL SELECT 'pit_stops', 'unknown_driver', (SELECT count(*) FROM ps WHERE driverId NOT IN (SELECT driverId FROM dr WHERE driverId IS NOT NULL) OR driverId IS NULL)
  UNION ALL SELECT 'lap_times', 'unknown_driver', (SELECT count(*) FROM lt WHERE driverId NOT IN (SELECT driverId FROM dr WHERE driverId IS NOT NULL) OR driverId IS NULL)
  UNION ALL SELECT 'qualifying', 'unknown_driver', (SELECT count(*) FROM qu WHERE driverId NOT IN (SELECT driverId FROM dr WHERE driverId IS NOT NULL) OR driverId IS NULL)
  UNION ALL SELECT 'results', 'unknown_constructor', (SELECT count(*) FROM re WHERE constructorId NOT IN (SELECT constructorId FROM co WHERE constructorId IS NOT NULL) OR constructorId IS NULL)
  UNION ALL SELECT 'qualifying', 'unknown_constructor', (SELECT count(*) FROM qu WHERE constructorId NOT IN (SELECT constructorId FROM co WHERE constructorId IS NOT NULL) OR constructorId IS NULL)
  UNION ALL SELECT 'races', 'unknown_circuit', (SELECT count(*) FROM ra WHERE circuitId NOT IN (SELECT circuitId FROM c WHERE circuitId IS NOT NULL) OR circuitId IS NULL)
)
SELECT dataset, rule, bad_rows::BIGINT AS bad_rows FROM rules WHERE bad_rows > 0
