-- Exchange names with path-breaking characters replaced by '_'.
SELECT exchange_id, exchange_name,
  regexp_replace(exchange_name, '[<>:"/\\|?* \x{00}]', '_', 'g') AS path_name
FROM exchanges
