-- Index quotes of 2025-01-01 .. 2025-03-31 (the default binds).
SELECT quote_date, instrument_id, exchange_id, loaded_at FROM quotes
WHERE asset_class = 'index' AND quote_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
