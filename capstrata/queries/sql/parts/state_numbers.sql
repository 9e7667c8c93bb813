TRY_CAST(current_price::VARCHAR AS DECIMAL(20, 8)) AS current_price,
TRY_CAST(total_volume::VARCHAR AS DECIMAL(30, 2)) AS total_volume,
TRY_CAST(market_cap::VARCHAR AS DECIMAL(30, 2)) AS market_cap,
TRY_CAST(price_change_pct_24h::VARCHAR AS DECIMAL(10, 4)) AS price_change_pct_24h
