WITH ${parsed_raw_records},
counts AS (SELECT ds, count(*) AS n, count(*) FILTER (len(missing) > 0) AS bad FROM parsed GROUP BY ds),
first_bad AS (
    SELECT * FROM parsed WHERE len(missing) > 0 QUALIFY row_number() OVER (PARTITION BY ds ORDER BY src_pos) = 1
)
SELECT ds, coalesce(n, 0) AS n_records, coalesce(bad, 0) AS bad_records, coalesce(bad = 0, false) AS passed,
       src_pos AS first_bad_pos, id AS first_bad_id, missing AS first_missing
FROM (SELECT ds FROM market_runs UNION SELECT ds FROM raw_records)
LEFT JOIN counts USING (ds) LEFT JOIN first_bad USING (ds)
