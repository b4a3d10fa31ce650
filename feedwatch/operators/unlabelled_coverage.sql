-- Coverage the monthly reports (window 2024-06-13 .. 2025-06-13) drop for want of labels.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2) AND quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))))
    AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7) AND quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3) AND quote_date BETWEEN DATE '2024-06-13' AND DATE '2025-06-13'
), c AS (
  SELECT asset_class, exchange_id, count(DISTINCT instrument_id) AS n FROM counted GROUP BY asset_class, exchange_id
)
SELECT c.asset_class, c.exchange_id,
  CASE WHEN e.exchange_id IS NULL THEN 'unknown_exchange'
       WHEN e.exchange_name IS NULL THEN 'no_name'
       WHEN co.country_id IS NULL OR co.country IS NULL THEN 'no_country' END AS reason,
  c.n AS n_instruments
FROM c LEFT JOIN exchanges e ON e.exchange_id = c.exchange_id
LEFT JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_id IS NULL OR e.exchange_name IS NULL OR co.country_id IS NULL OR co.country IS NULL
