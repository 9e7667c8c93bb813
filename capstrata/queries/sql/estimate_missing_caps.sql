WITH ${first_delivery},
logs AS (
    SELECT *, CASE WHEN total_volume > 0 THEN ln(total_volume) END AS v,
           CASE WHEN current_price > 0 THEN ln(current_price) END AS p,
           CASE WHEN market_cap > 0 THEN ln(market_cap) END AS c
    FROM quotes
),
training AS (SELECT v, p, c FROM logs WHERE v + p + c IS NOT NULL),
-- Regress on the volume, then regress what is left on the part of the price that the volume does not explain.
by_volume AS (
    SELECT regr_intercept(c, v) AS c0, regr_slope(c, v) AS c1, regr_intercept(p, v) AS p0, regr_slope(p, v) AS p1
    FROM training HAVING min(v) < max(v) AND min(p) < max(p) AND regr_r2(p, v) < 1 - 1e-12
),
model AS (SELECT c0, c1, p0, p1, regr_slope(c, p - p0 - p1 * v) AS c2 FROM training, by_volume GROUP BY ALL)
SELECT ds, src_pos, id, exp(c0 + c1 * v + c2 * (p - p0 - p1 * v)) AS estimated_cap,
       CASE WHEN estimated_cap >= 1e9 THEN 'highcap' WHEN estimated_cap < 1e9 THEN 'lowcap' END AS estimated_tier
FROM logs LEFT JOIN model ON true WHERE market_cap IS NULL
