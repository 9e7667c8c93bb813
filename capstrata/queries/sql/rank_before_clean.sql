WITH ${first_delivery},
tiered AS (
    SELECT *, ${tier} AS subset, current_price IS NULL OR price_change_pct_24h IS NULL AS dropped
    FROM quotes WHERE market_cap IS NOT NULL
)
SELECT ds, src_pos, id, subset, (row_number() OVER ahead)::INT AS volume_rank,
       (sum(dropped::INT) OVER ahead)::INT AS dropped_ahead
FROM tiered WINDOW ahead AS (PARTITION BY ds, subset ORDER BY ${by_volume})
QUALIFY NOT dropped AND volume_rank > 0
