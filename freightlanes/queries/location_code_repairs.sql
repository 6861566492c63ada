-- The known codes at most one edit away from each unknown code that orders use.
WITH lookup AS (
  SELECT location, arg_max(region, line_no) AS region FROM locations WHERE region IS NOT NULL GROUP BY location
),
named AS (
  SELECT unnest(list_distinct([origin, destination])) AS code, coalesce(list_sum(list_transform(packages, lambda p: coalesce(p.weight, 0))), 0)::BIGINT AS w FROM shipments
),
compared AS (
  SELECT code, count(*) AS n_orders, sum(w)::BIGINT AS weight,
         translate(trim(code, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
  FROM named WHERE code NOT IN (SELECT location FROM lookup) GROUP BY code
),
known AS (
  SELECT location, region,
         translate(trim(location, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS form
  FROM lookup
),
pairs AS (
  SELECT code, location, region, n_orders, weight,
         CASE WHEN c.form = k.form THEN 0 ELSE levenshtein(c.form, k.form) END AS distance
  FROM compared c, known k
  WHERE abs(length(c.form) - length(k.form)) <= 1
)
SELECT code AS unknown_code, location AS known_code, distance::INT AS distance, region, n_orders, weight
FROM pairs WHERE distance <= 1
QUALIFY distance = min(distance) OVER (PARTITION BY code)
