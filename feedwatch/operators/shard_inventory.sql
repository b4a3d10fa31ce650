-- Which (class, region, year) shards exist for 2023-2025, with size, date range and instruments.
WITH grid AS (
  SELECT * FROM (VALUES ('equity'), ('index'), ('fund')) a(asset_class),
                (VALUES ('europe'), ('asia'), ('america'), ('africa')) r(shard_region),
                (VALUES (2023), (2024), (2025)) y(shard_year)
), s AS (
  SELECT asset_class, shard_region, shard_year, count(*) AS n, min(quote_date) AS f, max(quote_date) AS l,
         count(DISTINCT instrument_id) AS ni
  FROM quotes GROUP BY asset_class, shard_region, shard_year
)
SELECT g.asset_class, g.shard_region, CAST(g.shard_year AS INTEGER) AS shard_year, s.n IS NOT NULL AS present,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_rows, s.f AS first_date, s.l AS last_date,
       CAST(coalesce(s.ni, 0) AS BIGINT) AS n_instruments
FROM grid g LEFT JOIN s ON s.asset_class = g.asset_class AND s.shard_region = g.shard_region AND s.shard_year = g.shard_year
