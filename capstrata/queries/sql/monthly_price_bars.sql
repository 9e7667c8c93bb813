SELECT id, date_trunc('month', ds)::DATE AS month, count(*) AS n_obs, first(current_price ORDER BY ds) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price, last(current_price ORDER BY ds) AS close_price,
       last(market_cap ORDER BY ds) AS close_cap, avg(total_volume) AS avg_volume
FROM published_snapshots WHERE id IS NOT NULL GROUP BY id, month
