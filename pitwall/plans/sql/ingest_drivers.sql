WITH last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
)
SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
       (struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname')) AS name, dob, nationality, '' AS data_source, file_date
FROM drivers d WHERE file_date = (SELECT d FROM last_drop)
