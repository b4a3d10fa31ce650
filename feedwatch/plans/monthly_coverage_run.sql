-- Rows of the three monthly reports for 2025-06-13, tagged with their class.
SELECT 'equity' AS asset_class, * FROM (
WITH q AS (
  SELECT DISTINCT CAST(year(quote_date) AS INT) AS year, CAST(month(quote_date) AS INT) AS month,
         instrument_id, exchange_id
  FROM quotes
  WHERE asset_class = 'equity'
    AND quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
    AND instrument_id IS NOT NULL
    AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL
         OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL
         OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)
         OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))
    AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
), c AS (
  SELECT exchange_id, year, month, count(*) AS n FROM q GROUP BY exchange_id, year, month
)
SELECT co.country, c.exchange_id, e.exchange_name, c.year, c.month, CAST(c.n AS BIGINT) AS n_instruments
FROM c
JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
)
UNION ALL
SELECT 'index', * FROM (
WITH q AS (
  SELECT DISTINCT CAST(year(quote_date) AS INT) AS year, CAST(month(quote_date) AS INT) AS month,
         instrument_id, exchange_id
  FROM quotes
  WHERE quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
    AND instrument_id IS NOT NULL
    AND ((asset_class = 'index'
          AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL
               OR low_trade IS NOT NULL OR close_mid IS NOT NULL
               OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)
               OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)))
      OR (asset_class = 'equity'
          AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL
               OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL
               OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)
               OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))))
    AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
), c AS (
  SELECT exchange_id, year, month, count(*) AS n FROM q GROUP BY exchange_id, year, month
)
SELECT co.country, c.exchange_id, e.exchange_name, c.year, c.month, CAST(c.n AS BIGINT) AS n_instruments
FROM c
JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
)
UNION ALL
SELECT 'fund', * FROM (
WITH q AS (
  SELECT DISTINCT CAST(year(quote_date) AS INT) AS year, CAST(month(quote_date) AS INT) AS month,
         instrument_id, exchange_id
  FROM quotes
  WHERE asset_class = 'fund'
    AND quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
    AND instrument_id IS NOT NULL
    AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL
         OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL
         OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)
         OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)
         OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL
         OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL
         OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL)
    AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), c AS (
  SELECT exchange_id, year, month, count(*) AS n FROM q GROUP BY exchange_id, year, month
)
SELECT co.country, c.exchange_id, e.exchange_name, c.year, c.month, CAST(c.n AS BIGINT) AS n_instruments
FROM c
JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
)
