WITH ${loadable_runs},
loads AS (SELECT date_trunc('quarter', ds) AS quarter, max(ds) AS last_ds FROM published_snapshots GROUP BY ALL),
written AS (SELECT date_trunc('quarter', ds) AS quarter, count(DISTINCT id) AS ids FROM loadable GROUP BY ALL),
history AS (
    SELECT ds, id, subset, ${state_numbers} FROM loadable
    UNION ALL BY NAME
    SELECT id, subset, current_price, market_cap FROM asset_state
),
served AS (
    SELECT last_ds, history.* FROM loads JOIN history ON ds IS NULL OR ds <= last_ds
    QUALIFY row_number() OVER (PARTITION BY last_ds, id ORDER BY ds DESC NULLS LAST) = 1
)
SELECT last_ds, coalesce(ids, 0) AS written_rows, count(id) AS table_rows,
       count(*) FILTER (subset = 'highcap') AS highcap_rows,
       sum(current_price)::DECIMAL(30, 8) AS total_price, sum(market_cap) AS total_market_cap
FROM loads LEFT JOIN written USING (quarter) LEFT JOIN served USING (last_ds)
GROUP BY last_ds, ids
