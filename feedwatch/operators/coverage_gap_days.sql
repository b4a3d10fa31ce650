-- Window weekdays (2025-05-29 .. 2025-06-13) on which an exchange of a daily report has no count.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND isodow(quote_date) <= 5 AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2) AND quote_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-13'
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND isodow(quote_date) <= 5 AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7) AND quote_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-13'
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND isodow(quote_date) <= 5 AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3) AND quote_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-13'
), c AS (
  SELECT DISTINCT asset_class, exchange_id, quote_date FROM counted
), rows AS (
  SELECT c.asset_class, c.exchange_id, e.exchange_name, co.country, c.quote_date FROM c
  JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS quote_date FROM generate_series(DATE '2025-05-29', DATE '2025-06-13', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
), covered AS (
  SELECT DISTINCT asset_class, exchange_id, exchange_name, country FROM rows
)
SELECT v.asset_class, v.exchange_id, v.exchange_name, v.country, d.quote_date
FROM covered v CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.asset_class = v.asset_class AND r.exchange_id = v.exchange_id
                  AND r.quote_date = d.quote_date)
