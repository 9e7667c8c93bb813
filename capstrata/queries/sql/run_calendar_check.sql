WITH runs AS (
    SELECT ds, count(*) AS n, count(*) FILTER (timezone('UTC', etl_extracted_at::TIMESTAMPTZ)::DATE > ds) AS late
    FROM published_snapshots GROUP BY ds
),
days AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM runs)
SELECT days.ds,
       CASE WHEN runs.n IS NULL THEN 'missing' WHEN isodow(days.ds) = 5 THEN 'published' ELSE 'off_schedule' END AS status,
       coalesce(runs.n, 0) AS n_rows, earlier.ds AS prev_ds, coalesce(runs.n, 0) / earlier.n AS size_ratio,
       coalesce(runs.late, 0) AS late_rows
FROM days LEFT JOIN runs ON runs.ds = days.ds ASOF LEFT JOIN runs earlier ON days.ds > earlier.ds
WHERE runs.n IS NOT NULL OR isodow(days.ds) = 5
