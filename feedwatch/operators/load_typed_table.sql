-- Exchanges loaded into a fresh typed table on 2025-06-13, integers read back as bigint.
SELECT DATE '2025-06-13' AS date_loading, CAST(exchange_id AS BIGINT) AS exchange_id,
       CAST(country_id AS BIGINT) AS country_id, exchange_name
FROM exchanges
