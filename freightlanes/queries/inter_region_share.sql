-- Crossing, internal and unroutable weight.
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
SELECT inter_weight, intra_weight, unrouted_weight,
       inter_weight::DOUBLE / nullif(inter_weight + intra_weight, 0)::DOUBLE AS inter_share
FROM (
  SELECT coalesce(sum(w) FILTER (WHERE origin_region IS NOT NULL AND dest_region IS NOT NULL
                                 AND origin_region <> dest_region), 0)::BIGINT AS inter_weight,
         coalesce(sum(w) FILTER (WHERE origin_region IS NOT NULL AND dest_region IS NOT NULL
                                 AND origin_region = dest_region), 0)::BIGINT AS intra_weight,
         coalesce(sum(w) FILTER (WHERE origin_region IS NULL OR dest_region IS NULL), 0)::BIGINT AS unrouted_weight
  FROM orders
)
