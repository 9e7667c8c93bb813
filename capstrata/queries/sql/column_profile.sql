WITH cells AS (
    SELECT ds, unnest(['current_price', 'total_volume', 'market_cap', 'price_change_percentage_24h']) AS column_name,
           unnest([current_price, total_volume, market_cap, price_change_percentage_24h]) AS sent
    FROM market_quotes
)
SELECT ds, column_name, count(*) - count(sent) AS n_null, count(sent) - count(x) AS n_nan, count(x) AS n_values,
       count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x < 0) AS n_negative,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value
FROM (SELECT *, CASE WHEN NOT isnan(sent) THEN sent END AS x FROM cells) GROUP BY ds, column_name
