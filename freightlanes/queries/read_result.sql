-- The four counts as labelled lines.
WITH counts AS (
  SELECT (SELECT count(*) FROM locations) AS n_locations,
         (SELECT count(*) FROM regions) AS n_regions,
         (SELECT count(*) FROM shipments) AS n_orders,
         (SELECT coalesce(sum(len(packages)), 0)::BIGINT FROM shipments) AS n_packages
)
SELECT 1 AS position, 'Number of locations: ' || n_locations AS line FROM counts
UNION ALL SELECT 2, 'Number of regions: ' || n_regions FROM counts
UNION ALL SELECT 3, 'Number of orders: ' || n_orders FROM counts
UNION ALL SELECT 4, 'Number of packages: ' || n_packages FROM counts
