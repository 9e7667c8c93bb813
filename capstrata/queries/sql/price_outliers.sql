WITH neighbours AS (
    SELECT ds, id, current_price, lag(current_price) OVER asset AS prev_price, lead(current_price) OVER asset AS next_price
    FROM published_snapshots WHERE id IS NOT NULL WINDOW asset AS (PARTITION BY id ORDER BY ds)
)
SELECT ds, id,
       CASE WHEN current_price > 5 * prev_price AND current_price > 5 * next_price THEN 'spike'
            WHEN prev_price > 5 * current_price AND next_price > 5 * current_price THEN 'dip' END AS kind,
       current_price, prev_price, next_price, current_price / sqrt(prev_price * next_price) AS factor
FROM neighbours WHERE kind IS NOT NULL
