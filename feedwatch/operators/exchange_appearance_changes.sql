-- Exchanges appearing or disappearing between consecutive months of the monthly
-- reports' window (2024-06-13 .. 2025-06-13, months 2024-06 .. 2025-06).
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
  SELECT asset_class, exchange_id, year(quote_date) * 12 + month(quote_date) - 1 AS i,
         count(DISTINCT instrument_id) AS n
  FROM counted GROUP BY asset_class, exchange_id, year(quote_date) * 12 + month(quote_date) - 1
), rows AS (
  SELECT c.asset_class, c.exchange_id, e.exchange_name, co.country, c.i, c.n FROM c
  JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
), ex AS (
  SELECT DISTINCT asset_class, exchange_id, exchange_name, country FROM rows
), steps AS (
  SELECT ex.*, s.i FROM ex CROSS JOIN (SELECT range AS i FROM range(2024 * 12 + 6, 2025 * 12 + 6)) s
), t AS (
  SELECT s.*, b.n AS nb, a.n AS na FROM steps s
  LEFT JOIN rows b ON b.asset_class = s.asset_class AND b.exchange_id = s.exchange_id AND b.i = s.i - 1
  LEFT JOIN rows a ON a.asset_class = s.asset_class AND a.exchange_id = s.exchange_id AND a.i = s.i
)
SELECT asset_class, exchange_id, exchange_name, country,
       CAST(i // 12 AS INTEGER) AS year, CAST(i % 12 + 1 AS INTEGER) AS month,
       CASE WHEN nb IS NULL THEN 'appeared' ELSE 'disappeared' END AS change,
       CAST(coalesce(nb, 0) AS BIGINT) AS n_before, CAST(coalesce(na, 0) AS BIGINT) AS n_after
FROM t WHERE (nb IS NULL) <> (na IS NULL)
