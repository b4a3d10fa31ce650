-- Daily run rows for every weekday report date 2025-04-01 .. 2025-06-13; each cell
-- appears under every report date whose 16-day window holds its day.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), c AS (
  SELECT asset_class, exchange_id, quote_date, count(DISTINCT instrument_id) AS n FROM counted
  WHERE instrument_id IS NOT NULL AND isodow(quote_date) <= 5
    AND quote_date BETWEEN DATE '2025-03-17' AND DATE '2025-06-13'
  GROUP BY asset_class, exchange_id, quote_date
), labelled AS (
  SELECT c.asset_class, co.country, c.exchange_id, e.exchange_name, c.quote_date, c.n
  FROM c JOIN exchanges e ON e.exchange_id = c.exchange_id
  JOIN countries co ON co.country_id = e.country_id
  WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
), grouped AS (
  SELECT l.asset_class, g.country_group, l.country, l.exchange_id, l.exchange_name, l.quote_date, l.n
  FROM labelled l JOIN (SELECT DISTINCT country, country_group FROM country_groups) g ON g.country = l.country
  WHERE l.asset_class = 'equity'
  UNION ALL
  SELECT asset_class, NULL, country, exchange_id, exchange_name, quote_date, n FROM labelled WHERE asset_class <> 'equity'
), days AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-04-01', DATE '2025-06-13', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
)
SELECT d.as_of, r.asset_class, r.country_group, r.country, r.exchange_id, r.exchange_name, r.quote_date,
       CAST(r.n AS BIGINT) AS n_instruments
FROM days d JOIN grouped r ON r.quote_date BETWEEN d.as_of - INTERVAL 15 DAY AND d.as_of
