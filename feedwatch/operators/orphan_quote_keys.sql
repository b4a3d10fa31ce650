-- Quote rows whose instrument or exchange does not resolve, per class and reason.
WITH tagged AS (
  SELECT asset_class, instrument_id, exchange_id, 'null_instrument' AS reason FROM quotes WHERE instrument_id IS NULL
  UNION ALL
  SELECT asset_class, instrument_id, exchange_id, 'unknown_instrument' FROM quotes q
  WHERE instrument_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.instrument_id = q.instrument_id)
  UNION ALL
  SELECT asset_class, instrument_id, exchange_id, 'null_exchange' FROM quotes WHERE exchange_id IS NULL
  UNION ALL
  SELECT asset_class, instrument_id, exchange_id, 'unknown_exchange' FROM quotes q
  WHERE exchange_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exchanges e WHERE e.exchange_id = q.exchange_id)
)
SELECT asset_class, reason, count(*) AS n_rows, count(DISTINCT instrument_id) AS n_instruments,
       count(DISTINCT exchange_id) AS n_exchanges
FROM tagged GROUP BY asset_class, reason
