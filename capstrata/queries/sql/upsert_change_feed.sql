WITH ${loadable_runs},
loaded AS (SELECT ds, id, symbol, name, ${state_numbers}, subset, etl_run_id FROM loadable),
stored AS (SELECT DATE '0001-01-01' AS ds, * FROM asset_state UNION ALL BY NAME SELECT * FROM loaded),
feed AS (
    SELECT b.ds, b.id, a.id IS NULL AS is_new, a.etl_run_id AS prev_run_id,
           list_filter(${changed_fields}, lambda field: field IS NOT NULL AND a.id IS NOT NULL) AS changed
    FROM loaded b ASOF LEFT JOIN stored a ON b.id = a.id AND b.ds > a.ds
)
SELECT ds, id, CASE WHEN is_new THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'unchanged' END AS action,
       changed, prev_run_id
FROM feed
