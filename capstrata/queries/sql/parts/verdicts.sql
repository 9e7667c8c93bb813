${kept},
measured AS (
    SELECT delivery, ds, count(src_pos) AS n_rows,
           count(src_pos) - count(DISTINCT [id]) FILTER (src_pos IS NOT NULL) AS duplicates,
           count(*) FILTER (current_price <= 0) AS bad_prices,
           count(src_pos) FILTER (${breaks_limits}) AS over_limits
    FROM (SELECT DISTINCT delivery, ds FROM quotes) LEFT JOIN kept USING (delivery, ds)
    GROUP BY delivery, ds
),
verdicts AS (
    SELECT *, duplicates + bad_prices = 0 AS passed,
           duplicates + bad_prices + over_limits = 0 AS loads,
           CASE WHEN duplicates + bad_prices = 0 THEN 'processed' ELSE 'failed' END AS zone,
           CASE WHEN duplicates > 0 THEN [duplicates || ' duplicate coin IDs'] ELSE [] END
           || CASE WHEN bad_prices > 0 THEN ['one or more coins have price <= 0'] ELSE [] END AS issues
    FROM measured
)
