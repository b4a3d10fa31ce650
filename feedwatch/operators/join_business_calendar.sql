-- Weekday calendar of 2025-05-29 .. 2025-06-13 left-joined to equity quotes.
WITH days AS (
  SELECT CAST(d AS DATE) AS quote_date FROM generate_series(DATE '2025-05-29', DATE '2025-06-13', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
)
SELECT d.quote_date, q.instrument_id, q.exchange_id
FROM days d LEFT JOIN quotes q ON q.quote_date = d.quote_date AND q.asset_class = 'equity'
