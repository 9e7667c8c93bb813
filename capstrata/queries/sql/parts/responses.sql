responses AS (
    SELECT *, elements IS NOT NULL AS usable
    FROM (
        SELECT DISTINCT *,
               CASE WHEN http_status = 200 AND json_valid(body) THEN
                   CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
               END AS elements
        FROM api_pages
    )
)
