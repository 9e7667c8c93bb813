staged AS (SELECT * FROM stage_highcap UNION ALL BY NAME SELECT * FROM stage_lowcap),
staged_counts AS (
    SELECT ds, count(*) AS n_rows, count(*) - count(DISTINCT [id]) AS duplicates,
           count(*) FILTER (current_price IS NULL OR current_price <= 0) AS bad_prices,
           count(*) - count(market_cap) AS null_caps
    FROM staged GROUP BY ds
)
