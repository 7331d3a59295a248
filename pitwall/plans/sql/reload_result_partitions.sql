WITH rows AS (
  SELECT * FROM results QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points,
       laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, '' AS data_source, file_date
FROM rows
