WITH ${both_deliveries},
${verdicts}
SELECT ds, tier AS subset, delivery, ${summary_measures}
FROM kept JOIN verdicts USING (delivery, ds)
WHERE passed AND (delivery = 2 OR ds NOT IN (SELECT ds FROM rerun_quotes))
GROUP BY ds, tier, delivery
