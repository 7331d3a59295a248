WITH last_drop AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races
    UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers
    UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops
    UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying)
)
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN date + time::TIME END AS race_timestamp
FROM races WHERE file_date = (SELECT d FROM last_drop)
