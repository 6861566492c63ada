-- The 100 heaviest location pairs.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT (row_number() OVER (ORDER BY weight DESC, origin, destination))::INTEGER AS rank,
       origin, destination, n_orders, weight
FROM (SELECT origin, destination, count(*) AS n_orders, sum(w)::BIGINT AS weight
      FROM weighted GROUP BY origin, destination)
ORDER BY weight DESC, origin, destination
LIMIT 100
