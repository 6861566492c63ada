-- The best relay region for every lane in the bottom 1.6% of the range.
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
),
totals AS (
  SELECT region_a, region_b, forward_weight + reverse_weight AS total_weight
  FROM lanes WHERE region_a <> region_b
),
bounds AS (
  SELECT min(total_weight)::DOUBLE AS lo, max(total_weight)::DOUBLE AS hi FROM totals
),
quiet AS (
  SELECT region_a, region_b, total_weight FROM totals, bounds
  WHERE total_weight < lo + (hi - lo) * 0.016::DOUBLE
),
ends AS (
  SELECT region_a AS region, region_b AS partner, total_weight AS w FROM totals
  UNION ALL SELECT region_b, region_a, total_weight FROM totals
),
relays AS (
  SELECT q.region_a, q.region_b, x.partner AS relay, least(x.w, y.w) AS relay_weight,
         row_number() OVER (PARTITION BY q.region_a, q.region_b ORDER BY least(x.w, y.w) DESC, x.partner) AS place
  FROM quiet q
  JOIN ends x ON x.region = q.region_a
  JOIN ends y ON y.region = q.region_b AND y.partner = x.partner
  WHERE least(x.w, y.w) > q.total_weight
)
SELECT q.region_a, q.region_b, q.total_weight, r.relay, r.relay_weight
FROM quiet q
LEFT JOIN relays r ON r.region_a = q.region_a AND r.region_b = q.region_b AND r.place = 1
