[
    CASE WHEN a.symbol IS DISTINCT FROM b.symbol THEN 'symbol' END,
    CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
    CASE WHEN a.current_price IS DISTINCT FROM b.current_price THEN 'current_price' END,
    CASE WHEN a.total_volume IS DISTINCT FROM b.total_volume THEN 'total_volume' END,
    CASE WHEN a.market_cap IS DISTINCT FROM b.market_cap THEN 'market_cap' END,
    CASE WHEN a.price_change_pct_24h IS DISTINCT FROM b.price_change_pct_24h THEN 'price_change_pct_24h' END,
    CASE WHEN a.subset IS DISTINCT FROM b.subset THEN 'subset' END
]
