WITH ${first_delivery},
${kept}
SELECT ds, ${snapshot_columns}, tier_rank AS volume_rank, tier AS subset
FROM kept
WHERE tier = 'highcap'
  AND ds NOT IN (SELECT ds FROM quotes WHERE market_cap >= 1e9 AND last_updated IS NOT NULL AND quoted_at IS NULL)
