-- The 20 heaviest senders.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT (row_number() OVER (ORDER BY weight_sent DESC, location))::INTEGER AS rank,
       location, n_orders, weight_sent
FROM (SELECT origin AS location, count(*) AS n_orders, sum(w)::BIGINT AS weight_sent
      FROM weighted GROUP BY origin)
ORDER BY weight_sent DESC, location
LIMIT 20
