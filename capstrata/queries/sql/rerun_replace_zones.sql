WITH ${both_deliveries},
${verdicts}
SELECT zone, ds, delivery, src_pos, id, current_price, total_volume, market_cap
FROM kept JOIN verdicts USING (delivery, ds)
WHERE delivery = 2 OR ds NOT IN (SELECT ds FROM rerun_quotes)
