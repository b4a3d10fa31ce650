-- Last known close_trade per instrument and exchange at every month end from July 2023 to June 2025.
WITH periods AS (
  SELECT last_day(CAST(d AS DATE)) AS period_date FROM generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(d)
)
SELECT period_date, instrument_id, exchange_id, quote_date AS price_date, close_trade AS price
FROM periods JOIN quotes ON quote_date <= period_date
WHERE instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND close_trade IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY period_date, instrument_id, exchange_id ORDER BY quote_date DESC, loaded_at DESC, close_trade DESC) = 1
