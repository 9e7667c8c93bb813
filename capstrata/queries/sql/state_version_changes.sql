WITH ${loadable_runs},
loaded AS (
    SELECT dense_rank() OVER (ORDER BY year(ds))::INT AS version, id, symbol, name, ${state_numbers}, subset, etl_run_id
    FROM loadable
    QUALIFY row_number() OVER (PARTITION BY year(ds), id ORDER BY ds DESC) = 1
),
stored AS (SELECT 0 AS version, * FROM asset_state UNION ALL BY NAME SELECT * FROM loaded)
SELECT b.version, b.id, CASE WHEN a.id IS NULL THEN 'insert' ELSE 'update' END AS action,
       list_filter(${changed_fields}, lambda field: field IS NOT NULL AND a.id IS NOT NULL) AS changed,
       a.current_price AS old_price, b.current_price AS new_price,
       a.etl_run_id AS old_run_id, b.etl_run_id AS new_run_id
FROM loaded b ASOF LEFT JOIN stored a ON b.id = a.id AND b.version > a.version
