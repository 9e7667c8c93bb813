WITH ${history},
gaps AS (SELECT id, ds, run_no, run_no - lag(run_no) OVER (PARTITION BY id ORDER BY ds) - 1 AS gap FROM history),
numbered AS (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY id ORDER BY ds) AS streak FROM gaps)
SELECT id, min(ds) AS first_ds, max(ds) AS last_ds, count(*)::INT AS n_runs,
       (max(gap) FILTER (gap > 0))::INT AS runs_away, max(ds) = (SELECT max(ds) FROM calendar) AS ongoing
FROM numbered GROUP BY id, streak
