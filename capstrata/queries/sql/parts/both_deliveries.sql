quotes AS (
    SELECT 1 AS delivery, ${quote_columns} FROM market_quotes
    UNION ALL
    SELECT 2 AS delivery, ${quote_columns} FROM rerun_quotes
)
