(id IS NULL OR symbol IS NULL OR name IS NULL
 OR length(id) > 100 OR length(symbol) > 20 OR length(name) > 200
 OR abs(current_price) >= 1e12 OR abs(total_volume) >= 1e28 OR abs(market_cap) >= 1e28
 OR abs(price_change_pct_24h) >= 999999.99995)
