-- Unbroken periods of each location in one region.
WITH in_force AS (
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
)
SELECT location, region, valid_from, valid_to FROM periods WHERE region IS NOT NULL
