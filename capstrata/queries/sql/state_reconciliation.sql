WITH ${loadable_runs},
due AS (
    SELECT id, symbol, name, ${state_numbers}, subset, etl_run_id
    FROM loadable QUALIFY ds = max(ds) OVER (PARTITION BY id)
),
compared AS (
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'not_loaded' WHEN b.id IS NULL THEN 'unpublished'
                WHEN a.etl_run_id IS NULL OR a.etl_run_id < b.etl_run_id THEN 'behind'
                WHEN a.etl_run_id > b.etl_run_id THEN 'ahead' ELSE 'altered' END AS finding,
           a.etl_run_id AS stored_run_id, b.etl_run_id AS published_run_id,
           list_filter(${changed_fields}, lambda field: field IS NOT NULL AND a.id = b.id) AS differing
    FROM asset_state a FULL JOIN due b ON a.id = b.id
)
SELECT * FROM compared WHERE finding <> 'altered' OR len(differing) > 0
