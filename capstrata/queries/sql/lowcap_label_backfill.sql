SELECT ds, id, total_volume, market_cap, 'lowcap' AS subset,
       row_number() OVER (PARTITION BY ds ORDER BY total_volume DESC NULLS LAST, id NULLS FIRST)::INT AS volume_rank
FROM published_snapshots stored WHERE stored.subset IS NULL AND market_cap < 1e9
