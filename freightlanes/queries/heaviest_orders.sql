-- Orders at least as heavy as the 100th heaviest.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT origin, destination, duration, n_packages, w AS order_weight
FROM weighted
WHERE w >= (SELECT min(w) FROM (SELECT w FROM weighted ORDER BY w DESC LIMIT 100))
