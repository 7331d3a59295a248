WITH qual AS (
  SELECT * FROM (SELECT DISTINCT * FROM qualifying)
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       least((CASE WHEN regexp_matches(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$') AND (regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT) <= 2147483647 THEN (regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT)::INT END), (CASE WHEN regexp_matches(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$') AND (regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT) <= 2147483647 THEN (regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT)::INT END), (CASE WHEN regexp_matches(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$') AND (regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT) <= 2147483647 THEN (regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1)::BIGINT * 60000 + regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2)::BIGINT * 1000 + regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3)::BIGINT)::INT END)) AS best_ms
FROM qual WHERE position = 1
