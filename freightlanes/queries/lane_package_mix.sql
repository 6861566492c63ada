-- Packages of each kind per lane.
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
SELECT region_a, region_b,
       CASE WHEN p.x = 10 AND p.y = 15 AND p.z = 1 AND p.weight = 1 THEN 'S'
            WHEN p.x = 15 AND p.y = 15 AND p.z = 15 AND p.weight = 5 THEN 'M'
            WHEN p.x = 50 AND p.y = 70 AND p.z = 20 AND p.weight = 10 THEN 'L'
            WHEN p.x = 120 AND p.y = 120 AND p.z = 120 AND p.weight = 60 THEN 'X'
            ELSE 'other' END AS kind,
       count(*) AS n_packages
FROM (
  SELECT least(origin_region, dest_region) AS region_a,
         greatest(origin_region, dest_region) AS region_b,
         unnest(packages) AS p
  FROM routed
)
GROUP BY 1, 2, 3
