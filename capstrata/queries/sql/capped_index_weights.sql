WITH RECURSIVE members AS (
    SELECT ds, id, market_cap / sum(market_cap) OVER run AS raw_weight, 5 / count(*) OVER run AS most
    FROM published_snapshots WHERE id IS NOT NULL AND market_cap > 0 WINDOW run AS (PARTITION BY ds)
),
-- Cut the weights above the limit and spread the excess, until no more are cut.
passes(ds, n_cut, factor) AS (
    SELECT DISTINCT ds, 0::BIGINT, 1::DOUBLE FROM members
    UNION ALL
    SELECT ds, count(*) FILTER (raw_weight * factor > most),
           (1 - sum(most) FILTER (raw_weight * factor > most)) / sum(raw_weight) FILTER (raw_weight * factor <= most)
    FROM passes JOIN members USING (ds) GROUP BY ds, n_cut HAVING count(*) FILTER (raw_weight * factor > most) > n_cut
)
SELECT ds, id, raw_weight, least(most, raw_weight * factor) AS weight
FROM members JOIN (SELECT ds, max(factor) AS factor FROM passes GROUP BY ds) USING (ds)
