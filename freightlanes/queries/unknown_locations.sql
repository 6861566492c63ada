-- Order codes without a region.
WITH lookup AS (
  SELECT location, arg_max(region, line_no) AS region
  FROM locations
  WHERE region IS NOT NULL
  GROUP BY location
)
SELECT location, sum(s)::BIGINT AS n_sent, sum(r)::BIGINT AS n_received
FROM (
  SELECT origin AS location, 1 AS s, 0 AS r FROM shipments
  UNION ALL
  SELECT destination, 0, 1 FROM shipments
) e
WHERE NOT EXISTS (SELECT 1 FROM lookup k WHERE k.location = e.location)
GROUP BY location
