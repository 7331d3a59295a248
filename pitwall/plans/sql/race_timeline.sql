WITH cur AS (
  FROM (FROM (SELECT DISTINCT * FROM results) QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) = 1)
  QUALIFY row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) = 1
), laps AS (
  SELECT raceId, driverId, lap, arg_max(struct_pack(ms := milliseconds, pos := position), file_date) AS x FROM lap_times GROUP BY ALL
), leaders AS (
  SELECT raceId, lap, min(driverId) AS driverId FROM laps WHERE x.pos = 1 GROUP BY ALL
), events AS (
  SELECT raceId, lap, 1 AS nth, 'lead' AS kind, driverId, NULL::INT AS ms, 0 AS then_by FROM leaders l
  WHERE driverId IS DISTINCT FROM (SELECT arg_max(b.driverId, b.lap) FROM leaders b WHERE b.raceId = l.raceId AND b.lap < l.lap)
  UNION ALL
  SELECT raceId, lap, 2, 'fastest', driverId, x.ms, 0 FROM laps l WHERE x.ms IS NOT NULL AND NOT EXISTS (
    FROM laps b WHERE b.raceId = l.raceId AND (b.lap < l.lap AND b.x.ms <= l.x.ms OR b.lap = l.lap AND b.x.ms < l.x.ms))
  UNION ALL
  SELECT raceId, s.lap, 3, 'stop', driverId, s.ms, stop
  FROM (SELECT raceId, driverId, stop, arg_max(struct_pack(lap := lap, ms := milliseconds), file_date) AS s FROM pit_stops GROUP BY ALL)
  UNION ALL
  SELECT raceId, laps, CASE WHEN position = 1 THEN 5 ELSE 4 END, CASE WHEN position = 1 THEN 'win' ELSE 'out' END, driverId, NULL, resultId
  FROM cur WHERE position IS NULL OR position = 1
)
SELECT raceId AS race_id, row_number() OVER (PARTITION BY raceId ORDER BY lap, nth, driverId, then_by) AS event, lap, kind,
       driverId AS driver_id, ms AS milliseconds
FROM events
