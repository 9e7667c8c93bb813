typed AS (
    SELECT *, json_type(record) = 'OBJECT' AS is_object,
           json_type(record, '$.id') AS id_type,
           json_type(record, '$.symbol') AS symbol_type,
           json_type(record, '$.name') AS name_type,
           json_type(record, '$.current_price') AS price_type,
           json_type(record, '$.total_volume') AS volume_type,
           json_type(record, '$.market_cap') AS cap_type,
           json_type(record, '$.price_change_percentage_24h') AS change_type,
           json_type(record, '$.last_updated') AS time_type,
           record ->> '$.last_updated' AS last_updated
    FROM (SELECT * REPLACE (coalesce(record::VARCHAR, 'null') AS record) FROM records)
),
valued AS (
    SELECT *, ${quoted_at} AS quoted_at,
           CASE WHEN id_type = 'VARCHAR' THEN record ->> '$.id' END AS id,
           CASE WHEN symbol_type = 'VARCHAR' THEN record ->> '$.symbol' END AS symbol,
           CASE WHEN name_type = 'VARCHAR' THEN record ->> '$.name' END AS name,
           CASE WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> '$.current_price' AS DOUBLE) END AS current_price,
           CASE WHEN volume_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> '$.total_volume' AS DOUBLE) END AS total_volume,
           CASE WHEN cap_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> '$.market_cap' AS DOUBLE) END AS market_cap,
           CASE WHEN change_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> '$.price_change_percentage_24h' AS DOUBLE) END AS price_change_percentage_24h
    FROM typed
),
faults AS (
    SELECT *,
           CASE WHEN is_object THEN list_filter([
               CASE WHEN price_type <> 'NULL' AND current_price IS NULL THEN 'current_price' END,
               CASE WHEN id_type <> 'NULL' AND id IS NULL THEN 'id' END,
               CASE WHEN time_type <> 'NULL' AND quoted_at IS NULL THEN 'last_updated' END,
               CASE WHEN cap_type <> 'NULL' AND market_cap IS NULL THEN 'market_cap' END,
               CASE WHEN name_type <> 'NULL' AND name IS NULL THEN 'name' END,
               CASE WHEN change_type <> 'NULL' AND price_change_percentage_24h IS NULL
                    THEN 'price_change_percentage_24h' END,
               CASE WHEN symbol_type <> 'NULL' AND symbol IS NULL THEN 'symbol' END,
               CASE WHEN volume_type <> 'NULL' AND total_volume IS NULL THEN 'total_volume' END
           ], lambda field: field IS NOT NULL) END AS bad_fields,
           list_filter(['current_price', 'id', 'price_change_percentage_24h', 'symbol', 'total_volume'],
                       lambda field: NOT list_contains(json_keys(record), field)) AS missing
    FROM valued
),
parsed AS (SELECT *, is_object AND len(bad_fields) = 0 AS well_formed FROM faults)
