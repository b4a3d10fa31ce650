-- Export file names derived from exchange names, with an md5 fallback.
WITH s AS (
  SELECT exchange_id, exchange_name,
    regexp_replace(exchange_name, '[^\p{L}\p{N}_\-. ]', '_', 'g') AS cleaned
  FROM exchanges
)
SELECT exchange_id, exchange_name,
  CASE WHEN regexp_full_match(cleaned, '[_ ]*') THEN 'empty_name_' || md5(exchange_name) ELSE cleaned END AS file_name
FROM s
