WITH ${first_delivery},
${verdicts},
stages AS (
    SELECT ds, ${tier} AS tier, current_price IS NOT NULL AND price_change_pct_24h IS NOT NULL AS complete FROM quotes
)
SELECT ds, count(*) AS raw_rows, count(*) FILTER (tier IS NULL) AS no_cap_rows,
       count(tier) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND tier = 'highcap') AS highcap_rows,
       count(*) FILTER (complete AND tier = 'lowcap') AS lowcap_rows,
       n_rows AS merged_rows, CASE WHEN loads THEN n_rows ELSE 0 END AS loaded_rows
FROM stages JOIN verdicts USING (ds) GROUP BY ds, n_rows, loads
