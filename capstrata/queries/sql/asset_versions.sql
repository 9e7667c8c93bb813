WITH ${history},
marked AS (
    SELECT *, [symbol, name, tier] IS DISTINCT FROM lag([symbol, name, tier]) OVER (PARTITION BY id ORDER BY ds) AS starts
    FROM history
),
numbered AS (SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY ds))::INT AS version FROM marked)
SELECT id, version, symbol, name, tier, min(ds) AS valid_from,
       lead(min(ds)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS n_runs
FROM numbered GROUP BY id, version, symbol, name, tier
