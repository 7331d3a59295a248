SELECT * FROM (
SELECT 'circuits' AS table_name, coalesce(n.circuitId, o.circuitId)::BIGINT AS entity_id,
       coalesce(n.file_date, o.next_date) AS file_date,
       CASE WHEN o.circuitId IS NULL THEN 'added' WHEN n.circuitId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.circuitId IS NOT NULL AND n.circuitId IS NOT NULL THEN concat_ws(',', CASE WHEN n.circuitId IS DISTINCT FROM o.circuitId THEN 'circuitId' END, CASE WHEN n.circuitRef IS DISTINCT FROM o.circuitRef THEN 'circuitRef' END, CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END, CASE WHEN n.location IS DISTINCT FROM o.location THEN 'location' END, CASE WHEN n.country IS DISTINCT FROM o.country THEN 'country' END, CASE WHEN n.lat IS DISTINCT FROM o.lat THEN 'lat' END, CASE WHEN n.lng IS DISTINCT FROM o.lng THEN 'lng' END, CASE WHEN n.alt IS DISTINCT FROM o.alt THEN 'alt' END, CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END) ELSE '' END AS columns
FROM (SELECT t.* FROM (SELECT DISTINCT * FROM circuits) t JOIN (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date FROM (SELECT DISTINCT file_date FROM circuits)) x USING (file_date) WHERE x.prev_date IS NOT NULL) n
FULL OUTER JOIN (SELECT t.*, x.next_date FROM (SELECT DISTINCT * FROM circuits) t JOIN (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM (SELECT DISTINCT file_date FROM circuits)) x USING (file_date) WHERE x.next_date IS NOT NULL) o
  ON n.circuitId = o.circuitId AND n.file_date = o.next_date
UNION ALL
SELECT 'races' AS table_name, coalesce(n.raceId, o.raceId)::BIGINT AS entity_id,
       coalesce(n.file_date, o.next_date) AS file_date,
       CASE WHEN o.raceId IS NULL THEN 'added' WHEN n.raceId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.raceId IS NOT NULL AND n.raceId IS NOT NULL THEN concat_ws(',', CASE WHEN n.raceId IS DISTINCT FROM o.raceId THEN 'raceId' END, CASE WHEN n.year IS DISTINCT FROM o.year THEN 'year' END, CASE WHEN n.round IS DISTINCT FROM o.round THEN 'round' END, CASE WHEN n.circuitId IS DISTINCT FROM o.circuitId THEN 'circuitId' END, CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END, CASE WHEN n.date IS DISTINCT FROM o.date THEN 'date' END, CASE WHEN n.time IS DISTINCT FROM o.time THEN 'time' END, CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END) ELSE '' END AS columns
FROM (SELECT t.* FROM (SELECT DISTINCT * FROM races) t JOIN (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date FROM (SELECT DISTINCT file_date FROM races)) x USING (file_date) WHERE x.prev_date IS NOT NULL) n
FULL OUTER JOIN (SELECT t.*, x.next_date FROM (SELECT DISTINCT * FROM races) t JOIN (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM (SELECT DISTINCT file_date FROM races)) x USING (file_date) WHERE x.next_date IS NOT NULL) o
  ON n.raceId = o.raceId AND n.file_date = o.next_date
UNION ALL
SELECT 'constructors' AS table_name, coalesce(n.constructorId, o.constructorId)::BIGINT AS entity_id,
       coalesce(n.file_date, o.next_date) AS file_date,
       CASE WHEN o.constructorId IS NULL THEN 'added' WHEN n.constructorId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.constructorId IS NOT NULL AND n.constructorId IS NOT NULL THEN concat_ws(',', CASE WHEN n.constructorId IS DISTINCT FROM o.constructorId THEN 'constructorId' END, CASE WHEN n.constructorRef IS DISTINCT FROM o.constructorRef THEN 'constructorRef' END, CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END, CASE WHEN n.nationality IS DISTINCT FROM o.nationality THEN 'nationality' END, CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END) ELSE '' END AS columns
FROM (SELECT t.* FROM (SELECT DISTINCT * FROM constructors) t JOIN (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date FROM (SELECT DISTINCT file_date FROM constructors)) x USING (file_date) WHERE x.prev_date IS NOT NULL) n
FULL OUTER JOIN (SELECT t.*, x.next_date FROM (SELECT DISTINCT * FROM constructors) t JOIN (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM (SELECT DISTINCT file_date FROM constructors)) x USING (file_date) WHERE x.next_date IS NOT NULL) o
  ON n.constructorId = o.constructorId AND n.file_date = o.next_date
UNION ALL
SELECT 'drivers' AS table_name, coalesce(n.driverId, o.driverId)::BIGINT AS entity_id,
       coalesce(n.file_date, o.next_date) AS file_date,
       CASE WHEN o.driverId IS NULL THEN 'added' WHEN n.driverId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.driverId IS NOT NULL AND n.driverId IS NOT NULL THEN concat_ws(',', CASE WHEN n.driverId IS DISTINCT FROM o.driverId THEN 'driverId' END, CASE WHEN n.driverRef IS DISTINCT FROM o.driverRef THEN 'driverRef' END, CASE WHEN n.number IS DISTINCT FROM o.number THEN 'number' END, CASE WHEN n.code IS DISTINCT FROM o.code THEN 'code' END, CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END, CASE WHEN n.dob IS DISTINCT FROM o.dob THEN 'dob' END, CASE WHEN n.nationality IS DISTINCT FROM o.nationality THEN 'nationality' END, CASE WHEN n.url IS DISTINCT FROM o.url THEN 'url' END) ELSE '' END AS columns
FROM (SELECT t.* FROM (SELECT DISTINCT * FROM drivers) t JOIN (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev_date FROM (SELECT DISTINCT file_date FROM drivers)) x USING (file_date) WHERE x.prev_date IS NOT NULL) n
FULL OUTER JOIN (SELECT t.*, x.next_date FROM (SELECT DISTINCT * FROM drivers) t JOIN (SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date FROM (SELECT DISTINCT file_date FROM drivers)) x USING (file_date) WHERE x.next_date IS NOT NULL) o
  ON n.driverId = o.driverId AND n.file_date = o.next_date
) WHERE change <> 'changed' OR columns <> ''
