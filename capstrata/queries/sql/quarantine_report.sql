WITH ${first_delivery},
${verdicts}
SELECT ds, generate_subscripts(issues, 1)::INT AS issue_no, unnest(issues) AS issue, zone, n_rows AS quarantined_rows
FROM verdicts
