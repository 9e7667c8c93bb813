WITH ${history},
placed AS (
    SELECT *, 'gainer' AS direction, row_number() OVER (PARTITION BY ds, tier ORDER BY price_change_pct_24h DESC, id) AS n
    FROM history WHERE price_change_pct_24h > 0
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY ds, tier ORDER BY price_change_pct_24h, id)
    FROM history WHERE price_change_pct_24h < 0
)
SELECT ds, tier, direction, n::INT AS place, id, symbol, price_change_pct_24h, market_cap FROM placed WHERE n <= 10
