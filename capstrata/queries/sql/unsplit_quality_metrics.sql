WITH ${first_delivery}
SELECT ds, count(*) AS n_rows, count(*) - count(DISTINCT [id]) AS duplicates,
       count(*) - count(current_price) AS null_prices, count(*) FILTER (current_price <= 0) AS nonpositive_prices,
       avg((market_cap IS NULL)::INT) AS null_cap_rate,
       count(*) FILTER (market_cap IS NULL) * 10 <= count(*) AS null_rate_ok
FROM quotes GROUP BY ds
