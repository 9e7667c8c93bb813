WITH ${staged}
SELECT CASE WHEN duplicates > 0 OR bad_prices > 0 OR null_caps * 10 > n_rows THEN 'failed' ELSE 'processed' END AS zone,
       staged.*
FROM staged JOIN staged_counts USING (ds)
