calendar AS (SELECT ds, row_number() OVER (ORDER BY ds) AS run_no FROM published_snapshots GROUP BY ds),
history AS (SELECT *, ${tier} AS tier FROM published_snapshots JOIN calendar USING (ds) WHERE id IS NOT NULL)
