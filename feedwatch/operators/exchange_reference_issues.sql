-- Exchanges whose reference data would drop or blur them in the coverage reports.
WITH e AS (
  SELECT x.exchange_id, x.exchange_name, x.country_id,
         c.country_id IS NOT NULL AS known_country, c.country,
         EXISTS (SELECT 1 FROM exchanges y WHERE y.exchange_name = x.exchange_name AND y.exchange_id <> x.exchange_id) AS shared,
         EXISTS (SELECT 1 FROM country_groups g WHERE g.country = c.country) AS grouped
  FROM exchanges x LEFT JOIN countries c ON c.country_id = x.country_id
), i AS (
  SELECT exchange_id, exchange_name, list_sort(list_filter([
    CASE WHEN exchange_name IS NULL THEN 'null_name' END,
    CASE WHEN exchange_name LIKE ' %' OR exchange_name LIKE '% ' THEN 'padded_name' END,
    CASE WHEN shared THEN 'shared_name' END,
    CASE WHEN country_id IS NULL THEN 'null_country_id' END,
    CASE WHEN country_id IS NOT NULL AND NOT known_country THEN 'unknown_country' END,
    CASE WHEN known_country AND country IS NULL THEN 'unnamed_country' END,
    CASE WHEN country IS NOT NULL AND NOT grouped THEN 'ungrouped_country' END], lambda x: x IS NOT NULL)) AS issues
  FROM e
)
SELECT exchange_id, exchange_name, issues FROM i WHERE len(issues) > 0
