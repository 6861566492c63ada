-- Locations listed in several regions.
SELECT location, count(*) AS n_lines, count(DISTINCT region) AS n_regions,
       arg_min(region, line_no) AS first_region, arg_max(region, line_no) AS final_region
FROM locations
WHERE region IS NOT NULL
GROUP BY location
HAVING count(DISTINCT region) >= 2
