-- Latest value of every price column per class, day, instrument and exchange.
SELECT asset_class, quote_date, instrument_id, exchange_id,
       (max({'l': loaded_at, 'p': open_trade}) FILTER (open_trade IS NOT NULL)).p AS open_trade,
       (max({'l': loaded_at, 'p': close_trade}) FILTER (close_trade IS NOT NULL)).p AS close_trade,
       (max({'l': loaded_at, 'p': high_trade}) FILTER (high_trade IS NOT NULL)).p AS high_trade,
       (max({'l': loaded_at, 'p': low_trade}) FILTER (low_trade IS NOT NULL)).p AS low_trade,
       (max({'l': loaded_at, 'p': close_mid}) FILTER (close_mid IS NOT NULL)).p AS close_mid,
       (max({'l': loaded_at, 'p': open_official}) FILTER (open_official IS NOT NULL)).p AS open_official,
       (max({'l': loaded_at, 'p': close_bid}) FILTER (close_bid IS NOT NULL)).p AS close_bid,
       (max({'l': loaded_at, 'p': close_ask}) FILTER (close_ask IS NOT NULL)).p AS close_ask,
       (max({'l': loaded_at, 'p': best_bid}) FILTER (best_bid IS NOT NULL)).p AS best_bid,
       (max({'l': loaded_at, 'p': best_ask}) FILTER (best_ask IS NOT NULL)).p AS best_ask,
       (max({'l': loaded_at, 'p': high_nav}) FILTER (high_nav IS NOT NULL)).p AS high_nav,
       (max({'l': loaded_at, 'p': low_nav}) FILTER (low_nav IS NOT NULL)).p AS low_nav,
       (max({'l': loaded_at, 'p': issue_value}) FILTER (issue_value IS NOT NULL)).p AS issue_value,
       (max({'l': loaded_at, 'p': redemption_value}) FILTER (redemption_value IS NOT NULL)).p AS redemption_value,
       (max({'l': loaded_at, 'p': reference_nav}) FILTER (reference_nav IS NOT NULL)).p AS reference_nav,
       (max({'l': loaded_at, 'p': provider_assets}) FILTER (provider_assets IS NOT NULL)).p AS provider_assets,
       (max({'l': loaded_at, 'p': provider_shares}) FILTER (provider_shares IS NOT NULL)).p AS provider_shares,
       max(loaded_at) AS last_loaded_at
FROM quotes WHERE instrument_id IS NOT NULL AND exchange_id IS NOT NULL
GROUP BY ALL
