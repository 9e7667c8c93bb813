WITH quotes AS (
    SELECT * FROM (SELECT 1 AS delivery, ${quote_columns} FROM market_quotes)
    QUALIFY row_number() OVER (PARTITION BY ds ORDER BY ${by_volume}) <= 50
),
${verdicts}
SELECT ds, tier AS subset, ${summary_measures}
FROM kept JOIN verdicts USING (delivery, ds) WHERE passed GROUP BY ds, tier
