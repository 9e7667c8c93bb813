WITH objects AS (SELECT *, count(*) OVER (PARTITION BY ds) AS n FROM raw_records WHERE json_type(record) = 'OBJECT'),
entries AS (SELECT ds, n, unnest(json_keys(record)) AS json_key, unnest(json_type(record, '$.*')) AS kind FROM objects),
counts AS (
    SELECT ds, json_key, n, count(*) AS n_records,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM entries GROUP BY ALL
)
SELECT ds, json_key, json_type, n_records, n_records / n AS share,
       min(ds) OVER same AS first_ds, max(ds) OVER same AS last_ds
FROM counts WINDOW same AS (PARTITION BY json_key, json_type)
