WITH ${first_delivery},
timed AS (SELECT ds, src_pos, ${snapshot_columns} FROM quotes WHERE id IS NOT NULL AND quoted_at IS NOT NULL)
SELECT id, timezone('UTC', api_last_updated) AS quoted_at, count(*) AS times_seen, min(ds) AS first_ds,
       max(ds) AS last_ds, first(current_price ORDER BY ds, src_pos) AS current_price
FROM timed GROUP BY id, api_last_updated
