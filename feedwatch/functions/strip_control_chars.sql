-- The instrument master with control characters (U+0000-001F, U+007F-009F) deleted.
SELECT instrument_id, instrument_type,
  regexp_replace(instrument_name, '[\x{00}-\x{1F}\x{7F}-\x{9F}]', '', 'g') AS instrument_name,
  regexp_replace(currency, '[\x{00}-\x{1F}\x{7F}-\x{9F}]', '', 'g') AS currency
FROM instruments
