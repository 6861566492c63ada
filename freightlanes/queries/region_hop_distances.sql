-- Fewest hops between regions joined by a chain of used routes.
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
),
vertices AS (
  SELECT origin_region AS region FROM routed UNION SELECT dest_region FROM routed
),
paths(source, target, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT p.source, e.dst, p.hops + 1
  FROM paths p JOIN edges e ON p.target = e.src
  WHERE p.hops < (SELECT count(*) FROM vertices)
)
SELECT source, target, min(hops)::INTEGER AS hops
FROM paths
WHERE source <> target
GROUP BY source, target
