WITH ${first_delivery}
SELECT ds, row_number() OVER (PARTITION BY ds ORDER BY ${by_volume})::INT AS place,
       src_pos, id, symbol, current_price, total_volume, market_cap
FROM quotes QUALIFY place <= 50
