WITH plausible AS (SELECT ds, id, market_cap, price_change_pct_24h AS y FROM published_snapshots WHERE abs(y) < 1000),
market AS (SELECT ds, sum(y * market_cap) / sum(market_cap) AS x FROM plausible WHERE market_cap > 0 GROUP BY ds)
SELECT id, count(*) AS n_runs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM plausible JOIN market USING (ds) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 8
