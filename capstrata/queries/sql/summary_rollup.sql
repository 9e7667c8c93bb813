SELECT CASE grouping(year, month, tier) WHEN 0 THEN 'month_tier' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, tier, count(*) AS n_rows, count(DISTINCT ds) AS n_runs, count(DISTINCT id) AS n_assets,
       avg(current_price) AS avg_price_usd, avg(price_change_pct_24h) AS avg_24h_change, sum(total_volume) AS volume_sum
FROM (SELECT *, year(ds)::INT AS year, month(ds)::INT AS month, ${tier} AS tier FROM published_snapshots)
GROUP BY ROLLUP (year, month, tier) HAVING count(*) > 0
