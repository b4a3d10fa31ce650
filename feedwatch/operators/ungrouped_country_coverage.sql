-- Daily equity coverage (2025-05-29 .. 2025-06-13) of countries in no country group.
WITH q AS (
  SELECT DISTINCT quote_date, instrument_id, exchange_id FROM quotes
  WHERE asset_class = 'equity' AND quote_date BETWEEN DATE '2025-05-29' AND DATE '2025-06-13' AND isodow(quote_date) <= 5 AND instrument_id IS NOT NULL
    AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
), c AS (
  SELECT exchange_id, quote_date, count(*) AS n FROM q GROUP BY exchange_id, quote_date
)
SELECT co.country, c.exchange_id, e.exchange_name, c.quote_date, CAST(c.n AS BIGINT) AS n_instruments
FROM c
JOIN exchanges e ON e.exchange_id = c.exchange_id
JOIN countries co ON co.country_id = e.country_id
WHERE e.exchange_name IS NOT NULL AND co.country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_groups g WHERE g.country = co.country)
