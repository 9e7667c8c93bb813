last_loaded AS (
    SELECT id, symbol, name, ${state_numbers},
           timezone('UTC', api_last_updated) AS api_last_updated, volume_rank, subset, etl_run_id,
           etl_extracted_at::TIMESTAMPTZ AS etl_extracted_at,
           min(loaded_at) OVER (PARTITION BY id) AS inserted_at
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, ds DESC) = 1
),
final_state AS (
    SELECT * FROM asset_state WHERE id NOT IN (SELECT id FROM last_loaded)
    UNION ALL
    SELECT last_loaded.* REPLACE (
        CASE WHEN asset_state.id IS NULL THEN last_loaded.inserted_at ELSE asset_state.inserted_at END AS inserted_at)
    FROM last_loaded LEFT JOIN asset_state ON asset_state.id = last_loaded.id
)
