kept AS (
    SELECT *, row_number() OVER (PARTITION BY delivery, ds, tier ORDER BY ${by_volume})::INT AS tier_rank
    FROM (SELECT *, ${tier} AS tier FROM quotes)
    WHERE current_price IS NOT NULL AND price_change_pct_24h IS NOT NULL AND market_cap IS NOT NULL
)
