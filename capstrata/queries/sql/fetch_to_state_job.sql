WITH ${best_responses},
fetches AS (SELECT ds, bool_and(usable) AS complete FROM best GROUP BY ds),
records AS (
    SELECT ds, (page, generate_subscripts(elements, 1)) AS src_pos, unnest(elements) AS record
    FROM best JOIN fetches USING (ds) WHERE complete
),
${parsed},
${gated_quotes},
${verdicts}
SELECT ds, coalesce(n_records, 0) AS landed_rows,
       CASE WHEN NOT complete THEN 'extract' WHEN passed IS NULL THEN 'raw_check'
            WHEN NOT passed THEN 'quality' WHEN NOT loads THEN 'load' END AS stopped_at,
       zone, coalesce(n_rows, 0) AS zone_rows, CASE WHEN loads THEN n_rows ELSE 0 END AS loaded_rows
FROM fetches LEFT JOIN gate USING (ds) LEFT JOIN verdicts USING (ds)
