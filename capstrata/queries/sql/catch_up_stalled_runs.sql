WITH records AS (
    SELECT * FROM raw_records
    WHERE ds NOT IN (
        SELECT ds FROM published_snapshots UNION SELECT ds FROM stage_highcap UNION SELECT ds FROM stage_lowcap
    )
),
${parsed},
${gated_quotes},
${verdicts},
${staged},
stored AS (
    SELECT *, 'published' AS resumed_from FROM published_snapshots
    UNION ALL BY NAME
    SELECT *, 'staged' AS resumed_from FROM staged WHERE ds NOT IN (SELECT ds FROM published_snapshots)
),
runs AS (
    SELECT ds, resumed_from,
           CASE WHEN resumed_from = 'staged' AND bool_or(duplicates + bad_prices > 0 OR null_caps * 10 > n_rows)
                THEN 'quality'
                WHEN bool_or(${breaks_limits} OR length(subset) > 10) THEN 'load' END AS stopped_at,
           count(*) AS zone_rows
    FROM stored LEFT JOIN staged_counts USING (ds) GROUP BY ds, resumed_from
    UNION ALL
    SELECT ds, 'landed',
           CASE WHEN passed IS NULL THEN 'raw_check' WHEN NOT passed THEN 'quality' WHEN NOT loads THEN 'load' END,
           coalesce(n_rows, 0)
    FROM gate LEFT JOIN verdicts USING (ds)
),
assets AS (
    SELECT id, min(ds) AS first_ds, max(ds) AS last_ds
    FROM (SELECT ds, id FROM stored UNION ALL SELECT ds, id FROM kept) JOIN runs USING (ds)
    WHERE stopped_at IS NULL GROUP BY id
)
SELECT *,
       (SELECT count(*) FROM assets ANTI JOIN asset_state USING (id) WHERE first_ds = ds) AS new_ids,
       (SELECT count(*) FROM assets WHERE last_ds = ds) AS current_rows
FROM runs
