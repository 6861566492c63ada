-- Orders per weight bucket of 10.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT (floor(w / 10) * 10)::BIGINT AS bucket_low, count(*) AS n_orders
FROM weighted
GROUP BY 1
