-- Smallest region code reachable from each region over inter-region traffic.
WITH RECURSIVE lookup AS (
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
),
edges AS (
  SELECT DISTINCT origin_region AS src, dest_region AS dst FROM routed WHERE origin_region <> dest_region
  UNION
  SELECT DISTINCT dest_region, origin_region FROM routed WHERE origin_region <> dest_region
),
vertices AS (
  SELECT origin_region AS region FROM routed UNION SELECT dest_region FROM routed
),
reach(v, w) AS (
  SELECT region, region FROM vertices
  UNION
  SELECT r.v, e.dst FROM reach r JOIN edges e ON r.w = e.src
)
SELECT v AS region, min(w) AS component
FROM reach
GROUP BY v
