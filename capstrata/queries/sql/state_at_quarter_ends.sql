WITH starts AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(ds)), max(ds), INTERVAL 3 MONTH)) AS first_day
    FROM published_snapshots
),
quarters AS (SELECT (first_day + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end FROM starts)
SELECT quarter_end, id, ds, symbol, current_price, total_volume, market_cap, (quarter_end - ds)::INT AS age_days
FROM quarters JOIN published_snapshots ON ds <= quarter_end WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY quarter_end, id ORDER BY ds DESC) = 1
