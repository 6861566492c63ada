-- The text lines written for each relation.
SELECT 'regions' AS relation, region AS line FROM regions
UNION ALL
SELECT 'locations', CASE WHEN region IS NULL THEN location ELSE location || chr(9) || region END
FROM locations
UNION ALL
SELECT 'orders',
       origin || chr(9) || destination || chr(9) || duration::VARCHAR || chr(9)
       || coalesce(array_to_string(requirements, ','), '') || chr(9)
       || array_to_string(list_transform(packages, lambda p:
            p.x::VARCHAR || ',' || p.y::VARCHAR || ',' || p.z::VARCHAR || ',' || p.weight::VARCHAR), ';')
FROM shipments
WHERE duration IS NOT NULL
  AND coalesce(len(packages), 0) > 0
  AND NOT list_bool_or(list_transform(packages, lambda p:
        p.x IS NULL OR p.y IS NULL OR p.z IS NULL OR p.weight IS NULL))
