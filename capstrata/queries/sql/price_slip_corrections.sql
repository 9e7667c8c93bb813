WITH capped AS (
    SELECT *, log10(market_cap) - log10(current_price) AS supply,
           coalesce(lag(market_cap) OVER by_date, lead(market_cap) OVER by_date) AS near_cap
    FROM published_snapshots WHERE id IS NOT NULL AND market_cap > 0
    WINDOW by_date AS (PARTITION BY id ORDER BY ds)
),
shifted AS (
    SELECT *, median(supply) OVER (PARTITION BY id) - supply AS shift FROM capped
    QUALIFY count(*) OVER (PARTITION BY id) >= 3
)
SELECT ds, id, current_price, round(shift)::INT AS digits, current_price / pow(10, digits) AS corrected_price
FROM shifted
WHERE abs(shift - digits) <= 0.1 AND abs(log10(market_cap) - log10(near_cap)) < abs(digits) / 2
