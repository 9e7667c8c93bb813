${responses},
best AS (
    SELECT *, count(*) OVER (PARTITION BY ds, page) AS responses FROM responses
    QUALIFY row_number() OVER (PARTITION BY ds, page ORDER BY usable DESC, fetched_at DESC, response_id DESC) = 1
)
