WITH ${parsed_raw_records},
${gated_quotes},
${verdicts}
SELECT ds, CASE WHEN passed THEN 'LOADED' ELSE 'QUARANTINED' END AS outcome, coalesce(issues, []) AS issues,
       CASE WHEN passed IS NULL THEN 'raw_check' WHEN passed AND NOT loads THEN 'load' END AS error_stage
FROM (SELECT ds FROM market_runs UNION SELECT ds FROM raw_records) LEFT JOIN verdicts USING (ds)
