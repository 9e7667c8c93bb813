WITH spelled AS (
    SELECT ds, id, current_price, current_price::VARCHAR AS text,
           length(rtrim(regexp_extract(text, '\.(\d+)', 1), '0'))
               - coalesce(TRY_CAST(split_part(text, 'e', 2) AS INT), 0) AS decimals
    FROM published_snapshots
),
rounded AS (
    SELECT *, CASE WHEN current_price < 5e-9 THEN 0 ELSE TRY_CAST(text AS DECIMAL(20, 8)) END::DECIMAL(20, 8) AS stored_price
    FROM spelled WHERE decimals > 8
)
SELECT ds, id, current_price, stored_price,
       CASE WHEN stored_price = 0 THEN -1
            ELSE (stored_price::DECIMAL(37, 25) - TRY_CAST(text AS DECIMAL(37, 25)))::DOUBLE / current_price
       END AS relative_error,
       stored_price = 0 AS stored_as_zero
FROM rounded
