WITH ${history},
peaks AS (SELECT *, max(current_price) OVER (PARTITION BY id ORDER BY ds) AS peak FROM history),
worst AS (
    SELECT id, ds, peak, 1 - current_price / peak AS depth, count(*) OVER (PARTITION BY id) AS n_obs FROM peaks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC, ds) = 1
)
SELECT id, n_obs, depth AS max_drawdown,
       min(h.ds) FILTER (depth > 0 AND h.current_price = peak) AS peak_ds,
       CASE WHEN depth > 0 THEN worst.ds END AS trough_ds,
       min(h.ds) FILTER (depth > 0 AND h.ds > worst.ds AND h.current_price >= peak) AS recovered_ds
FROM worst JOIN history h USING (id) GROUP BY id, n_obs, depth, worst.ds
