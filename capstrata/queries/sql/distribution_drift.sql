WITH cells AS (
    SELECT ds, unnest(['current_price', 'total_volume', 'market_cap', 'price_change_percentage_24h']) AS column_name,
           unnest([current_price, total_volume, market_cap, price_change_percentage_24h]) AS sent
    FROM market_quotes
),
binned AS (
    SELECT *, CASE WHEN sent IS NULL OR isnan(sent) THEN 'missing' WHEN sent = 0 THEN 'zero'
                   ELSE concat(sign(sent), 'e', floor(log10(abs(sent)))::INT) END AS bin
    FROM cells
),
runs AS (
    SELECT ds, column_name, lag(ds) OVER by_date AS prev_ds, count(*) AS n_rows,
           avg(CASE WHEN bin NOT IN ('missing', 'zero') THEN ln(abs(sent)) END) AS level
    FROM binned GROUP BY ds, column_name WINDOW by_date AS (PARTITION BY column_name ORDER BY ds)
),
shares AS (
    SELECT ds, column_name, bin, count(*) / n_rows AS share FROM binned JOIN runs USING (ds, column_name)
    GROUP BY ds, column_name, bin, n_rows
),
changes AS (
    SELECT runs.ds, runs.column_name, bin, sum(CASE WHEN shares.ds = runs.ds THEN share ELSE -share END) AS change
    FROM runs JOIN shares ON shares.column_name = runs.column_name AND shares.ds IN (runs.ds, runs.prev_ds)
    GROUP BY ALL
)
SELECT now.ds, now.column_name, now.prev_ds, now.n_rows,
       (SELECT sum(abs(change)) / 2 FROM changes WHERE ds = now.ds AND column_name = now.column_name) AS distance,
       exp(now.level - earlier.level) AS size_ratio
FROM runs now JOIN runs earlier ON earlier.ds = now.prev_ds AND earlier.column_name = now.column_name
