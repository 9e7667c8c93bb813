WITH ${parsed_raw_records},
${gated_quotes},
${verdicts},
stops AS (
    SELECT ds, CASE WHEN NOT open THEN 'raw_check' WHEN NOT passed THEN 'quality' WHEN NOT loads THEN 'load' END
                   AS stopped_at
    FROM gate LEFT JOIN verdicts USING (ds)
),
sources AS (
    SELECT id, ds AS source_ds, src_pos AS source_pos FROM kept JOIN stops USING (ds) WHERE stopped_at IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ds DESC) = 1
),
sent AS (
    SELECT id, source_ds, source_pos, max(ds) AS newest_ds,
           count(DISTINCT ds) FILTER (source_ds IS NULL OR ds > source_ds) AS missed_runs
    FROM parsed LEFT JOIN sources USING (id) WHERE id IS NOT NULL GROUP BY id, source_ds, source_pos
)
SELECT id, source_ds IS NOT NULL OR asset_state.id IS NOT NULL AS in_state, source_ds, source_pos, newest_ds,
       coalesce(missed_runs, 0)::INT AS missed_runs,
       CASE WHEN missed_runs > 0 THEN coalesce(stopped_at, 'cleaning') END AS held_by
FROM sent FULL JOIN asset_state USING (id) LEFT JOIN stops ON stops.ds = newest_ds
