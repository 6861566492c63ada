-- The location-to-region lookup.
SELECT location, arg_max(region, line_no) AS region, max(line_no) AS line_no
FROM locations
WHERE region IS NOT NULL
GROUP BY location
