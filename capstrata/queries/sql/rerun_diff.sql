WITH ${both_deliveries},
firsts AS (
    SELECT * FROM quotes WHERE id IS NOT NULL AND ds IN (SELECT ds FROM rerun_quotes)
    QUALIFY row_number() OVER (PARTITION BY delivery, ds, id ORDER BY src_pos) = 1
),
paired AS (
    SELECT ds, id,
           CASE WHEN a.delivery IS NULL THEN 'added' WHEN b.delivery IS NULL THEN 'removed' ELSE 'changed' END AS difference,
           list_filter([
               CASE WHEN a.symbol IS DISTINCT FROM b.symbol THEN 'symbol' END,
               CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
               CASE WHEN a.current_price IS DISTINCT FROM b.current_price THEN 'current_price' END,
               CASE WHEN a.total_volume IS DISTINCT FROM b.total_volume THEN 'total_volume' END,
               CASE WHEN a.market_cap IS DISTINCT FROM b.market_cap THEN 'market_cap' END,
               CASE WHEN a.price_change_pct_24h IS DISTINCT FROM b.price_change_pct_24h
                    THEN 'price_change_percentage_24h' END
           ], lambda field: field IS NOT NULL AND a.delivery IS NOT NULL AND b.delivery IS NOT NULL) AS changed,
           a.current_price AS old_price, b.current_price AS new_price
    FROM (FROM firsts WHERE delivery = 1) a FULL JOIN (FROM firsts WHERE delivery = 2) b USING (ds, id)
)
SELECT * FROM paired WHERE difference <> 'changed' OR len(changed) > 0
