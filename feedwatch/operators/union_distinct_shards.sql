-- Equity shards over 2025-05-29 .. 2025-06-13 without duplicate rows (storage columns
-- ignored), then the keys of identified priced rows.
WITH d AS (
  SELECT DISTINCT quote_date, instrument_id, exchange_id, asset_class,
    open_trade, close_trade, high_trade, low_trade, close_mid, open_official, close_bid, close_ask, best_bid, best_ask,
    high_nav, low_nav, issue_value, redemption_value, reference_nav, provider_assets, provider_shares
  FROM quotes WHERE asset_class = 'equity' AND quote_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-13'
)
SELECT quote_date, instrument_id, exchange_id FROM d WHERE instrument_id IS NOT NULL AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))
