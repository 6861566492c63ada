-- Weight sent, received and kept per region.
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
SELECT region,
       sum(sent)::BIGINT AS sent_weight, sum(received)::BIGINT AS received_weight,
       sum(internal)::BIGINT AS internal_weight, (sum(sent) - sum(received))::BIGINT AS net_weight
FROM (
  SELECT origin_region AS region,
         CASE WHEN origin_region <> dest_region THEN w ELSE 0 END AS sent,
         0 AS received,
         CASE WHEN origin_region = dest_region THEN w ELSE 0 END AS internal
  FROM routed
  UNION ALL
  SELECT dest_region, 0, w, 0 FROM routed WHERE origin_region <> dest_region
)
GROUP BY region
