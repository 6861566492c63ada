-- Orders set aside at landing, with the first later moment at which both ends have a region.
WITH fields AS (
  SELECT file_path, line_no, line, file_time,
         regexp_full_match(line, '[A-Za-z0-9_]+\t[A-Za-z0-9_]+\t[0-9]+\t[A-Za-z0-9_,]*\t[0-9,;]+') AS shaped,
         string_split(line, chr(9)) AS f
  FROM order_lines
),
parsed AS (
  SELECT file_path, line_no, line, file_time,
         coalesce(shaped
           AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
           AND list_bool_and(list_transform(string_split(f[5], ';'), lambda g:
                 len(string_split(g, ',')) >= 4
                 AND list_bool_and(list_transform(string_split(g, ','), lambda n:
                       n <> '' AND TRY_CAST(n AS BIGINT) IS NOT NULL)))), false) AS ok,
         f
  FROM fields
),
good AS (
  SELECT file_path, line_no, line, file_time,
         f[1] AS origin, f[2] AS destination, CAST(f[3] AS BIGINT) AS duration,
         CASE WHEN f[4] = '' THEN []::VARCHAR[] ELSE string_split(f[4], ',') END AS requirements,
         list_transform(string_split(f[5], ';'), lambda g: {
           'x': CAST(string_split(g, ',')[1] AS BIGINT),
           'y': CAST(string_split(g, ',')[2] AS BIGINT),
           'z': CAST(string_split(g, ',')[3] AS BIGINT),
           'weight': CAST(string_split(g, ',')[4] AS BIGINT)}) AS packages
  FROM parsed WHERE ok
),
in_force AS (
  SELECT location, changed_at, region FROM location_changes
  QUALIFY row_number() OVER (PARTITION BY location, changed_at ORDER BY change_id DESC) = 1
),
moves AS (
  SELECT * FROM in_force
  QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY location ORDER BY changed_at)
),
periods AS (
  SELECT location, region, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY location ORDER BY changed_at) AS valid_to
  FROM moves
),
common AS (
  SELECT g.file_path, g.line_no, g.file_time, greatest(o.valid_from, d.valid_from) AS starts,
         o.region AS origin_region, d.region AS dest_region
  FROM good g
  JOIN periods o ON o.location = g.origin AND o.region IS NOT NULL
  JOIN periods d ON d.location = g.destination AND d.region IS NOT NULL
  WHERE greatest(o.valid_from, d.valid_from) < coalesce(least(o.valid_to, d.valid_to), 'infinity')
    AND coalesce(least(o.valid_to, d.valid_to), 'infinity') > g.file_time
)
SELECT file_path, line_no, starts AS recovered_at, origin_region, dest_region
FROM (
  SELECT * FROM common QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY starts) = 1
)
WHERE starts > file_time
