WITH ${first_delivery},
${kept}
SELECT ds, tier AS subset, ${summary_measures} FROM kept GROUP BY ds, tier
