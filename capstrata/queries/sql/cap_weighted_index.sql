WITH ${history},
members AS (
    SELECT b.ds, b.current_price / a.current_price AS ratio, a.market_cap AS weight
    FROM history b JOIN history a ON a.id = b.id AND a.run_no = b.run_no - 1
    WHERE a.market_cap > 0 AND b.current_price / a.current_price BETWEEN 0.2 AND 5
),
links AS (
    SELECT ds, count(ratio) AS n_members, coalesce(sum(ratio * weight) / sum(weight), 1) AS growth
    FROM calendar LEFT JOIN members USING (ds) GROUP BY ds
)
SELECT *, 1000 * product(growth) OVER (ORDER BY ds) AS index_level FROM links
