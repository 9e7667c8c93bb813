WITH ${first_delivery}
SELECT ds, src_pos, ${snapshot_columns}, last_updated IS NOT NULL AND quoted_at IS NULL AS bad_time
FROM quotes WHERE current_price IS NOT NULL AND price_change_pct_24h IS NOT NULL
