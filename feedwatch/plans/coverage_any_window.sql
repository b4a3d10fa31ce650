-- Distinct instruments per exchange, country and overall for eight quarters and one year.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)))) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), quarters AS (
  SELECT CAST(d AS DATE) AS window_start, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS window_end
  FROM generate_series(DATE '2023-07-01', DATE '2025-04-01', INTERVAL 3 MONTH) t(d)
), windows AS (
  SELECT * FROM quarters UNION ALL SELECT DATE '2024-06-13', DATE '2025-06-13'
), labelled AS (
  SELECT asset_class, quote_date, instrument_id, c.exchange_id, country
  FROM (SELECT DISTINCT * FROM counted WHERE instrument_id IS NOT NULL) c
  JOIN exchanges e ON e.exchange_id = c.exchange_id JOIN countries co ON co.country_id = e.country_id
  WHERE exchange_name IS NOT NULL AND country IS NOT NULL
), areas AS (
  SELECT asset_class, quote_date, instrument_id, 'exchange' AS area_type, CAST(exchange_id AS VARCHAR) AS area FROM labelled
  UNION ALL SELECT asset_class, quote_date, instrument_id, 'country', country FROM labelled
  UNION ALL SELECT asset_class, quote_date, instrument_id, 'all', 'all' FROM labelled
)
SELECT window_start, window_end, asset_class, area_type, area, count(DISTINCT instrument_id) AS n_instruments
FROM windows JOIN areas ON quote_date BETWEEN window_start AND window_end
GROUP BY ALL
