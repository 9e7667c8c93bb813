count(*) AS coin_count, avg(current_price) AS avg_price_usd, sum(market_cap) AS total_market_cap,
avg(price_change_pct_24h) AS avg_24h_change
