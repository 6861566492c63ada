-- Counts of the dataset.
SELECT (SELECT count(*) FROM locations) AS n_locations,
       (SELECT count(*) FROM regions) AS n_regions,
       (SELECT count(*) FROM shipments) AS n_orders,
       (SELECT coalesce(sum(len(packages)), 0)::BIGINT FROM shipments) AS n_packages
