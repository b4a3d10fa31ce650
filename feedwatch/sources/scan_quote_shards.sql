-- Equity quote rows of all four regions in 2023-2025.
SELECT * FROM quotes
WHERE asset_class = 'equity' AND shard_region IN ('europe', 'asia', 'america', 'africa')
  AND shard_year IN (2023, 2024, 2025)
