WITH changes AS (SELECT ds, id, total_volume, price_change_pct_24h AS x FROM published_snapshots WHERE id IS NOT NULL),
leaders AS (
    SELECT id FROM changes WHERE ds = (SELECT max(ds) FROM published_snapshots) AND total_volume IS NOT NULL
    ORDER BY total_volume DESC, id LIMIT 50
),
pairs AS (
    SELECT a.id, b.id AS leader_id, count(*) AS n_runs, corr(a.x, b.x) AS correlation
    FROM changes a JOIN changes b ON a.ds = b.ds AND a.id <> b.id WHERE b.id IN (FROM leaders)
    GROUP BY a.id, b.id HAVING count(*) >= 8 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(correlation, 9) DESC, leader_id)::INT AS place,
       leader_id, n_runs, correlation
FROM pairs QUALIFY place <= 3
