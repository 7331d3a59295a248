SELECT a.file_date, 'circuits' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, NULL::BIGINT AS races FROM circuits GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM circuits) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'races' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, count(DISTINCT raceId)::BIGINT AS races FROM races GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM races) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'constructors' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, NULL::BIGINT AS races FROM constructors GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM constructors) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'drivers' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, NULL::BIGINT AS races FROM drivers GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM drivers) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'results' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, count(DISTINCT raceId)::BIGINT AS races FROM results GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM results) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'pit_stops' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, count(DISTINCT raceId)::BIGINT AS races FROM pit_stops GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'lap_times' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, count(DISTINCT raceId)::BIGINT AS races FROM lap_times GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM lap_times) GROUP BY file_date) b USING (file_date)
UNION ALL
SELECT a.file_date, 'qualifying' AS dataset, a.rows, b.distinct_rows, a.races FROM
  (SELECT file_date, count(*)::BIGINT AS rows, count(DISTINCT raceId)::BIGINT AS races FROM qualifying GROUP BY file_date) a
  JOIN (SELECT file_date, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM qualifying) GROUP BY file_date) b USING (file_date)
