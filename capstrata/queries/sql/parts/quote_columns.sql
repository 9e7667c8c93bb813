ds, src_pos, id, symbol, name,
CASE WHEN NOT isnan(current_price) THEN current_price END AS current_price,
CASE WHEN NOT isnan(total_volume) THEN total_volume END AS total_volume,
CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
CASE WHEN NOT isnan(price_change_percentage_24h) THEN price_change_percentage_24h END AS price_change_pct_24h,
last_updated, ${quoted_at} AS quoted_at
