-- Imbalance and ratio of every inter-region lane.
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
),
lanes AS (
  SELECT least(origin_region, dest_region) AS region_a,
         greatest(origin_region, dest_region) AS region_b,
         sum(CASE WHEN origin_region <= dest_region THEN w ELSE 0 END)::BIGINT AS forward_weight,
         sum(CASE WHEN origin_region > dest_region THEN w ELSE 0 END)::BIGINT AS reverse_weight
  FROM routed
  GROUP BY 1, 2
)
SELECT region_a, region_b, forward_weight, reverse_weight, imbalance, ratio,
       coalesce(ratio >= 0.33::DOUBLE, false) AS qualifies
FROM (
  SELECT *, abs(forward_weight - reverse_weight) AS imbalance,
         CASE WHEN greatest(forward_weight, reverse_weight) = 0 THEN NULL
              ELSE abs(forward_weight - reverse_weight)::DOUBLE
                   / greatest(forward_weight, reverse_weight)::DOUBLE END AS ratio
  FROM lanes WHERE region_a <> region_b
)
