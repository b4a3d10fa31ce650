-- Every quote row with the type of each master row of its id.
SELECT q.quote_date, q.instrument_id, q.exchange_id, q.asset_class, i.instrument_type
FROM quotes q LEFT JOIN instruments i ON i.instrument_id = q.instrument_id
