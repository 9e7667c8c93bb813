WITH ${parsed_raw_records}
SELECT ds, src_pos, is_object, id, symbol, name, current_price, total_volume, market_cap,
       price_change_percentage_24h, quoted_at AS last_updated, bad_fields
FROM parsed
