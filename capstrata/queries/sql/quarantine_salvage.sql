WITH ${first_delivery},
${verdicts},
survivors AS (
    SELECT * FROM kept JOIN verdicts USING (delivery, ds)
    WHERE NOT passed AND id IS NOT NULL AND current_price > 0
    QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY quoted_at DESC NULLS LAST, src_pos) = 1
)
SELECT ds, id, src_pos, current_price, total_volume, market_cap, tier AS subset,
       row_number() OVER (PARTITION BY ds, tier ORDER BY ${by_volume})::INT AS volume_rank
FROM survivors
