SELECT ds, lower(trim(symbol, ' ')) AS ticker, count(DISTINCT id) AS n_assets, count(DISTINCT symbol) AS n_spellings,
       first(id ORDER BY market_cap DESC, id) AS leader_id, max(market_cap) AS leader_cap, sum(market_cap) AS total_cap
FROM published_snapshots WHERE id IS NOT NULL AND trim(symbol, ' ') <> ''
GROUP BY ds, ticker HAVING n_assets > 1
