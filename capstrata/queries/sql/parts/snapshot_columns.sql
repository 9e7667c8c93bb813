id, symbol, name, current_price, total_volume, market_cap, price_change_pct_24h,
make_timestamp(epoch_us(quoted_at) - (epoch_us(quoted_at) % 1000 + 1000) % 1000) AS api_last_updated,
ds::VARCHAR AS etl_run_id, '2026-01-02T18:00:00+00:00' AS etl_extracted_at
