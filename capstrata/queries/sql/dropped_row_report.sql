WITH ${first_delivery}
SELECT ds, src_pos, id, total_volume, ${tier} AS lost_from,
       list_filter([
           CASE WHEN market_cap IS NULL THEN 'no_market_cap' END,
           CASE WHEN current_price IS NULL THEN 'no_price' END,
           CASE WHEN price_change_pct_24h IS NULL THEN 'no_change' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM quotes WHERE market_cap IS NULL OR current_price IS NULL OR price_change_pct_24h IS NULL
