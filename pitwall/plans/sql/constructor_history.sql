WITH rows AS (SELECT DISTINCT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, url, file_date FROM constructors),
idx AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS i FROM (SELECT DISTINCT file_date FROM rows)),
r AS (
  SELECT rows.*, idx.i,
         CASE WHEN lag(idx.i) OVER w IS NULL OR lag(idx.i) OVER w <> idx.i - 1 OR NOT (constructor_ref IS NOT DISTINCT FROM lag(constructor_ref) OVER w AND name IS NOT DISTINCT FROM lag(name) OVER w AND nationality IS NOT DISTINCT FROM lag(nationality) OVER w AND url IS NOT DISTINCT FROM lag(url) OVER w) THEN 1 ELSE 0 END AS start
  FROM rows JOIN idx USING (file_date)
  WINDOW w AS (PARTITION BY constructor_id ORDER BY idx.i)
),
v AS (SELECT *, sum(start) OVER (PARTITION BY constructor_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS ver FROM r),
g AS (SELECT constructor_id, ver, constructor_ref, name, nationality, url, min(i) AS from_i, max(i) AS to_i FROM v GROUP BY constructor_id, ver, constructor_ref, name, nationality, url)
SELECT g.constructor_id, g.constructor_ref, g.name, g.nationality, g.url, f.file_date AS valid_from, t.file_date AS valid_to,
       t.file_date IS NULL AS is_current
FROM g JOIN idx f ON f.i = g.from_i LEFT JOIN idx t ON t.i = g.to_i + 1
