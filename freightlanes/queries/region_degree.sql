-- Distinct partner regions per region.
WITH lookup AS (
  SELECT location, arg_max(region, line_no) AS region
  FROM locations
  WHERE region IS NOT NULL
  GROUP BY location
),
orders AS (
  SELECT s.*, o.region AS origin_region, d.region AS dest_region,
         coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
  LEFT JOIN lookup o ON s.origin = o.location
  LEFT JOIN lookup d ON s.destination = d.location
),
routed AS (
  SELECT * FROM orders WHERE origin_region IS NOT NULL AND dest_region IS NOT NULL
)
SELECT region, count(DISTINCT out_to) AS n_out, count(DISTINCT in_from) AS n_in,
       count(DISTINCT coalesce(out_to, in_from)) AS n_partners
FROM (
  SELECT origin_region AS region,
         CASE WHEN origin_region <> dest_region THEN dest_region END AS out_to,
         NULL::VARCHAR AS in_from
  FROM routed
  UNION ALL
  SELECT dest_region, NULL::VARCHAR,
         CASE WHEN origin_region <> dest_region THEN origin_region END
  FROM routed
)
GROUP BY region
