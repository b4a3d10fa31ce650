-- Per class and month, how many quote rows carry each price term.
SELECT asset_class, CAST(year(quote_date) AS INTEGER) AS year, CAST(month(quote_date) AS INTEGER) AS month,
  count(*) AS n_rows,
  count(*) FILTER (WHERE instrument_id IS NOT NULL) AS n_identified,
  count(*) FILTER (WHERE open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL) AS n_trade,
  count(*) FILTER (WHERE open_official IS NOT NULL) AS n_official,
  count(*) FILTER (WHERE (close_bid IS NOT NULL AND close_ask IS NOT NULL)) AS n_bid_ask,
  count(*) FILTER (WHERE (best_bid IS NOT NULL AND best_ask IS NOT NULL)) AS n_best,
  count(*) FILTER (WHERE (close_bid IS NULL) <> (close_ask IS NULL) OR (best_bid IS NULL) <> (best_ask IS NULL)) AS n_half_pair,
  count(*) FILTER (WHERE high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL) AS n_fund,
  count(*) FILTER (WHERE NOT (open_trade IS NOT NULL OR close_trade IS NOT NULL OR high_trade IS NOT NULL OR low_trade IS NOT NULL OR close_mid IS NOT NULL OR open_official IS NOT NULL OR close_bid IS NOT NULL OR close_ask IS NOT NULL
                         OR best_bid IS NOT NULL OR best_ask IS NOT NULL OR high_nav IS NOT NULL OR low_nav IS NOT NULL OR issue_value IS NOT NULL OR redemption_value IS NOT NULL OR reference_nav IS NOT NULL OR provider_assets IS NOT NULL OR provider_shares IS NOT NULL)) AS n_empty
FROM quotes
GROUP BY asset_class, year(quote_date), month(quote_date)
