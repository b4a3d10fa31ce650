-- Quote keys stored in two or more regional shards.
SELECT asset_class, quote_date, instrument_id, exchange_id,
       CAST(count(DISTINCT shard_region) AS INTEGER) AS n_regions,
       list_sort(list(DISTINCT shard_region)) AS regions,
       count(*) AS n_rows
FROM quotes
WHERE instrument_id IS NOT NULL AND exchange_id IS NOT NULL
GROUP BY asset_class, quote_date, instrument_id, exchange_id
HAVING count(DISTINCT shard_region) >= 2
