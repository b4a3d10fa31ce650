-- A CSV round trip returns the instrument master unchanged.
SELECT instrument_id, instrument_type, instrument_name, currency FROM instruments
