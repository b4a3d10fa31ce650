-- Exchanges on which the instruments of a vanished exchange live on.
WITH counted AS (
  SELECT 'equity' AS asset_class, quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 2)
  UNION ALL
  SELECT 'index', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE ((asset_class = 'index' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))) OR (asset_class = 'equity' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL))))
    AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 7)
  UNION ALL
  SELECT 'fund', quote_date, instrument_id, exchange_id, loaded_at FROM quotes
  WHERE asset_class = 'fund' AND (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR (close_bid IS NOT NULL AND close_ask IS NOT NULL) OR (best_bid IS NOT NULL AND best_ask IS NOT NULL) OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AND instrument_id IS NOT NULL AND exchange_id IS NOT NULL AND instrument_id IN (SELECT instrument_id FROM instruments WHERE instrument_type = 3)
), p AS (
  SELECT DISTINCT asset_class, quote_date, instrument_id, exchange_id FROM counted
), d AS (
  SELECT *, date_trunc('month', quote_date)::DATE AS m FROM p WHERE isodow(quote_date) < 6
), gone AS (
  SELECT asset_class, exchange_id, max(quote_date) AS last_date, max(m) AS l FROM d GROUP BY asset_class, exchange_id
  QUALIFY max(m) < max(max(m)) OVER (PARTITION BY asset_class)
), members AS (
  SELECT DISTINCT asset_class, exchange_id, instrument_id, l FROM d JOIN gone USING (asset_class, exchange_id)
  WHERE m IN (l, (l - INTERVAL 1 MONTH)::DATE)
), later AS (
  SELECT DISTINCT members.*, d.exchange_id AS successor_id,
         EXISTS (SELECT 1 FROM d AS b WHERE b.asset_class = members.asset_class AND b.instrument_id = members.instrument_id
                 AND b.exchange_id = d.exchange_id AND b.m <= members.l) AS known
  FROM members JOIN d ON d.asset_class = members.asset_class AND d.instrument_id = members.instrument_id AND d.m > members.l
), successors AS (
  SELECT asset_class, exchange_id, successor_id, count(*) AS n_continued, count(*) FILTER (NOT known) AS n_moved FROM later GROUP BY ALL
)
SELECT asset_class, exchange_id, successor_id, last_date,
       (SELECT count(*) FROM members WHERE members.asset_class = gone.asset_class AND members.exchange_id = gone.exchange_id) AS n_members,
       coalesce(n_continued, 0) AS n_continued, coalesce(n_moved, 0) AS n_moved
FROM gone LEFT JOIN successors USING (asset_class, exchange_id)
