WITH ${history}
SELECT calendar.ds, coalesce(a.tier, 'absent') AS from_tier, coalesce(b.tier, 'absent') AS to_tier, count(*) AS n_assets
FROM (SELECT id, tier, run_no + 1 AS run_no FROM history) a
FULL JOIN (SELECT id, tier, run_no FROM history) b USING (id, run_no)
JOIN calendar USING (run_no)
WHERE run_no > 1 GROUP BY ALL
