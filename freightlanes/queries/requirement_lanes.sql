-- The five lanes carrying the most weight per handling tag.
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
tagged AS (
  SELECT origin_region, dest_region, w,
         unnest(list_distinct(list_filter(
           list_transform(coalesce(requirements, []::VARCHAR[]), lambda t: lower(regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))),
           lambda t: length(t) > 0))) AS tag
  FROM routed
),
per_lane AS (
  SELECT tag, least(origin_region, dest_region) AS region_a, greatest(origin_region, dest_region) AS region_b,
         sum(w)::BIGINT AS weight, count(*) AS n_orders
  FROM tagged
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT tag, region_a, region_b, weight, n_orders,
         (row_number() OVER (PARTITION BY tag ORDER BY weight DESC, region_a, region_b))::INTEGER AS rank
  FROM per_lane
) WHERE rank <= 5
