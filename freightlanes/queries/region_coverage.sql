-- Listed regions against regions in use.
WITH lookup AS (
  SELECT location, arg_max(region, line_no) AS region
  FROM locations
  WHERE region IS NOT NULL
  GROUP BY location
)
SELECT coalesce(l.region, u.region) AS region,
       coalesce(l.n_listed, 0)::BIGINT AS n_listed, coalesce(u.n_locations, 0)::BIGINT AS n_locations
FROM (SELECT region, count(*) AS n_listed FROM regions GROUP BY region) l
FULL OUTER JOIN (SELECT region, count(*) AS n_locations FROM lookup GROUP BY region) u
  ON l.region = u.region
