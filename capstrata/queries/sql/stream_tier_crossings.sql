SELECT id, ds, CASE WHEN market_cap >= 1e9 THEN 'up' ELSE 'down' END AS direction, market_cap,
       lag(ds) OVER asset AS prev_ds, lag(market_cap) OVER asset AS prev_cap
FROM published_snapshots WHERE id IS NOT NULL WINDOW asset AS (PARTITION BY id ORDER BY ds)
QUALIFY (market_cap >= 1e9) <> (prev_cap >= 1e9)
