-- Days until the prices of each exchange first arrive.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)))) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), k AS (
  SELECT asset_class, exchange_id, date_diff('day', quote_date, CAST(min(loaded_at) AS DATE)) AS delay
  FROM counted WHERE instrument_id IS NOT NULL AND exchange_id IS NOT NULL
  GROUP BY asset_class, quote_date, instrument_id, exchange_id
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY asset_class, exchange_id ORDER BY delay) / count(*) OVER (PARTITION BY asset_class, exchange_id) AS share FROM k
)
SELECT asset_class, exchange_id, count(*) AS n_keys, count(*) FILTER (delay > 15) AS n_missed,
       CAST(min(delay) FILTER (share >= 0.5) AS INT) AS median_delay, CAST(min(delay) FILTER (share >= 0.99) AS INT) AS p99_delay,
       CAST(max(delay) AS INT) AS max_delay
FROM ranked GROUP BY asset_class, exchange_id
