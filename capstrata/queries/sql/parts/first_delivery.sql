quotes AS (SELECT 1 AS delivery, ${quote_columns} FROM market_quotes)
