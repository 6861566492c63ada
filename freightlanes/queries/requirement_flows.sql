-- Orders and weight per normalized tag.
WITH weighted AS (
  SELECT s.*, coalesce(len(s.packages), 0)::INTEGER AS n_packages, coalesce(list_sum(list_transform(s.packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w
  FROM shipments s
)
SELECT tag, count(*) AS n_orders, sum(w)::BIGINT AS total_weight
FROM (
  SELECT unnest(list_distinct(list_filter(
           list_transform(coalesce(requirements, []::VARCHAR[]), lambda t: lower(regexp_replace(t, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))),
           lambda t: length(t) > 0))) AS tag,
         w
  FROM weighted
)
GROUP BY tag
