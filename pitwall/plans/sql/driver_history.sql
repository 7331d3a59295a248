WITH rows AS (SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code, struct_extract(name, 'forename') AS forename, struct_extract(name, 'surname') AS surname, dob, nationality, url, file_date FROM drivers),
idx AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS i FROM (SELECT DISTINCT file_date FROM rows)),
r AS (
  SELECT rows.*, idx.i,
         CASE WHEN lag(idx.i) OVER w IS NULL OR lag(idx.i) OVER w <> idx.i - 1 OR NOT (driver_ref IS NOT DISTINCT FROM lag(driver_ref) OVER w AND number IS NOT DISTINCT FROM lag(number) OVER w AND code IS NOT DISTINCT FROM lag(code) OVER w AND forename IS NOT DISTINCT FROM lag(forename) OVER w AND surname IS NOT DISTINCT FROM lag(surname) OVER w AND dob IS NOT DISTINCT FROM lag(dob) OVER w AND nationality IS NOT DISTINCT FROM lag(nationality) OVER w AND url IS NOT DISTINCT FROM lag(url) OVER w) THEN 1 ELSE 0 END AS start
  FROM rows JOIN idx USING (file_date)
  WINDOW w AS (PARTITION BY driver_id ORDER BY idx.i)
),
v AS (SELECT *, sum(start) OVER (PARTITION BY driver_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS ver FROM r),
g AS (SELECT driver_id, ver, driver_ref, number, code, forename, surname, dob, nationality, url, min(i) AS from_i, max(i) AS to_i FROM v GROUP BY driver_id, ver, driver_ref, number, code, forename, surname, dob, nationality, url)
SELECT g.driver_id, g.driver_ref, g.number, g.code, g.forename, g.surname, g.dob, g.nationality, g.url, f.file_date AS valid_from, t.file_date AS valid_to,
       t.file_date IS NULL AS is_current
FROM g JOIN idx f ON f.i = g.from_i LEFT JOIN idx t ON t.i = g.to_i + 1
