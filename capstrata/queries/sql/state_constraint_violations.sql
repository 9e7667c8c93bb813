WITH texts AS (
    SELECT ds, id, unnest(['id', 'symbol', 'name', 'subset']) AS column_name,
           unnest([id, symbol, name, subset]) AS text, unnest([100, 20, 200, 10]) AS longest
    FROM published_snapshots
),
numbers AS (
    SELECT ds, id, unnest(['current_price', 'total_volume', 'market_cap', 'price_change_pct_24h']) AS column_name,
           unnest([current_price, total_volume, market_cap, price_change_pct_24h]) AS number,
           unnest([1e12, 1e28, 1e28, 999999.99995::DOUBLE]) AS too_large
    FROM published_snapshots
)
SELECT ds, id, column_name, 'not_null' AS rule FROM texts WHERE text IS NULL AND column_name <> 'subset'
UNION ALL SELECT ds, id, column_name, 'too_long' FROM texts WHERE length(text) > longest
UNION ALL SELECT ds, id, column_name, 'overflow' FROM numbers WHERE abs(number) >= too_large
