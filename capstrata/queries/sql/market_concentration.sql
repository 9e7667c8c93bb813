WITH shares AS (
    SELECT ds, market_cap, market_cap / sum(market_cap) OVER run AS share, count(*) OVER run AS n,
           row_number() OVER falling AS place, market_cap - lead(market_cap) OVER falling AS step
    FROM published_snapshots WHERE market_cap > 0
    WINDOW run AS (PARTITION BY ds), falling AS (PARTITION BY ds ORDER BY market_cap DESC)
)
SELECT ds, n AS n_assets, coalesce(sum(share) FILTER (market_cap >= 1e9), 0) AS highcap_share,
       sum(share) FILTER (place <= 10) AS top_ten_share, sum(share * share) AS hhi,
       -- The step below a place separates place * (n - place) pairs.
       coalesce(sum(step * place * (n - place)), 0) / (n * sum(market_cap)) AS gini
FROM shares GROUP BY ds, n
