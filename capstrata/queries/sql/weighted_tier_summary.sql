SELECT ds, ${tier} AS tier, median(current_price) AS median_price, median(price_change_pct_24h) AS median_change,
       sum(price_change_pct_24h * market_cap) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0)
           AS cap_weighted_change,
       sum(total_volume) FILTER (market_cap > 0) / sum(market_cap) FILTER (market_cap > 0 AND total_volume IS NOT NULL)
           AS turnover,
       count(*) FILTER (price_change_pct_24h > 0) AS advancers, count(*) FILTER (price_change_pct_24h < 0) AS decliners
FROM published_snapshots GROUP BY ds, tier
