-- A fresh snapshot of the exchanges table returns its rows unchanged.
SELECT exchange_id, country_id, exchange_name FROM exchanges
