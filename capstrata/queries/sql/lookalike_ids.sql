WITH seen AS (
    SELECT id, count(*) AS n_runs, min(ds) AS first_ds, max(ds) AS last_ds
    FROM published_snapshots WHERE id IS NOT NULL GROUP BY id
)
SELECT id, first_value(id) OVER (alike ORDER BY n_runs DESC, id) AS usual_id, count(*) OVER alike AS n_spellings,
       n_runs, first_ds, last_ds
FROM seen WINDOW alike AS (PARTITION BY lower(trim(id, ' '))) QUALIFY n_spellings > 1
