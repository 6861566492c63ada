-- Packages and weight per standard kind.
SELECT CASE WHEN p.x = 10 AND p.y = 15 AND p.z = 1 AND p.weight = 1 THEN 'S'
            WHEN p.x = 15 AND p.y = 15 AND p.z = 15 AND p.weight = 5 THEN 'M'
            WHEN p.x = 50 AND p.y = 70 AND p.z = 20 AND p.weight = 10 THEN 'L'
            WHEN p.x = 120 AND p.y = 120 AND p.z = 120 AND p.weight = 60 THEN 'X'
            ELSE 'other' END AS kind,
       count(*) AS n_packages, coalesce(sum(coalesce(p.weight, 0)), 0)::BIGINT AS total_weight
FROM (SELECT unnest(packages) AS p FROM shipments)
GROUP BY 1
