WITH ${first_delivery},
${kept}
SELECT ds, ${snapshot_columns}
FROM kept
WHERE tier = 'lowcap'
  AND ds NOT IN (SELECT ds FROM quotes WHERE market_cap < 1e9 AND last_updated IS NOT NULL AND quoted_at IS NULL)
