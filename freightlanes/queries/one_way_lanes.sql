-- Inter-region lanes used in one direction only.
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
       CASE WHEN rn = 0 THEN 'forward' ELSE 'reverse' END AS direction,
       CASE WHEN rn = 0 THEN fn ELSE rn END AS n_orders,
       CASE WHEN rn = 0 THEN fw ELSE rw END AS weight
FROM (
  SELECT least(origin_region, dest_region) AS region_a,
         greatest(origin_region, dest_region) AS region_b,
         count(*) FILTER (WHERE origin_region <= dest_region) AS fn,
         count(*) FILTER (WHERE origin_region > dest_region) AS rn,
         coalesce(sum(w) FILTER (WHERE origin_region <= dest_region), 0)::BIGINT AS fw,
         coalesce(sum(w) FILTER (WHERE origin_region > dest_region), 0)::BIGINT AS rw
  FROM routed
  GROUP BY 1, 2
)
WHERE region_a <> region_b AND (fn = 0 OR rn = 0)
