-- Instruments of the master without a price in the 16 days up to 2025-06-13.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))))
    AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), p AS (
  SELECT DISTINCT asset_class, quote_date, instrument_id, exchange_id FROM counted
), priced AS (
  SELECT * FROM p WHERE quote_date <= DATE '2025-06-13'
), listed AS (
  SELECT DISTINCT CASE instrument_type WHEN 2 THEN 'equity' WHEN 3 THEN 'fund' ELSE 'index' END AS asset_class, instrument_id
  FROM instruments WHERE instrument_type IN (2, 3, 7)
), latest AS (
  SELECT asset_class, instrument_id, max(quote_date) AS last_date FROM priced GROUP BY ALL
)
SELECT asset_class, instrument_id, last_date,
       (SELECT list(exchange_id ORDER BY exchange_id) FROM priced
        WHERE priced.asset_class = listed.asset_class AND priced.instrument_id = listed.instrument_id AND quote_date = last_date) AS last_exchanges
FROM listed LEFT JOIN latest USING (asset_class, instrument_id)
WHERE last_date IS NULL OR last_date < DATE '2025-05-29'
