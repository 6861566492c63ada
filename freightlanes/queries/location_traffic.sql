-- Orders and weight sent and received per code.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT location, sum(s)::BIGINT AS n_sent, sum(ws)::BIGINT AS weight_sent,
       sum(r)::BIGINT AS n_received, sum(wr)::BIGINT AS weight_received
FROM (
  SELECT origin AS location, 1 AS s, w AS ws, 0 AS r, 0 AS wr FROM weighted
  UNION ALL
  SELECT destination, 0, 0, 1, w FROM weighted
)
GROUP BY location
