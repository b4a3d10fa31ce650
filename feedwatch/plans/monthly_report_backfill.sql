-- Monthly run rows for every month end from July 2023 to June 2025, each over its own 366 days.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)))) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), days AS (
  SELECT last_day(CAST(d AS DATE)) AS as_of FROM generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d)
), c AS (
  SELECT as_of, asset_class, exchange_id, CAST(year(quote_date) AS INT) AS year, CAST(month(quote_date) AS INT) AS month, count(DISTINCT instrument_id) AS n
  FROM days JOIN counted ON quote_date BETWEEN as_of - 365 AND as_of
  GROUP BY ALL
)
SELECT as_of, asset_class, country, c.exchange_id, exchange_name, year, month, n AS n_instruments
FROM c JOIN exchanges e ON e.exchange_id = c.exchange_id JOIN countries co ON co.country_id = e.country_id
WHERE exchange_name IS NOT NULL AND country IS NOT NULL
