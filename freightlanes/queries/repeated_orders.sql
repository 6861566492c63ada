-- Orders occurring more than once.
SELECT origin, destination, duration, requirements, packages, count(*) AS n_copies
FROM shipments
GROUP BY origin, destination, duration, requirements, packages
HAVING count(*) > 1
