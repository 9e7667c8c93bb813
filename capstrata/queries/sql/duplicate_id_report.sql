WITH ${first_delivery},
${kept}
SELECT ds, id, count(*) AS copies,
       count(DISTINCT (symbol, name, current_price, total_volume, market_cap, price_change_pct_24h)) AS variants,
       count(DISTINCT tier) = 2 AS across_tiers, min(src_pos) AS first_pos, max(src_pos) AS last_pos
FROM kept GROUP BY ds, id HAVING count(*) > 1
