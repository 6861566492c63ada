-- Location lines that cannot be used, with the reason.
SELECT location, region, line_no,
       CASE WHEN region IS NULL THEN 'no_region'
            WHEN NOT regexp_full_match(location, '[A-Za-z0-9_]+') THEN 'bad_code'
            WHEN region NOT IN (SELECT region FROM regions) THEN 'unlisted_region' END AS reason
FROM locations
WHERE region IS NULL
   OR NOT regexp_full_match(location, '[A-Za-z0-9_]+')
   OR region NOT IN (SELECT region FROM regions)
