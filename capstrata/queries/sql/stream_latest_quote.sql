WITH ${first_delivery}
SELECT id, quoted_at, ds, src_pos, symbol, current_price, total_volume, market_cap
FROM quotes WHERE id IS NOT NULL AND current_price > 0 AND quoted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at DESC, ds DESC, src_pos DESC) = 1
