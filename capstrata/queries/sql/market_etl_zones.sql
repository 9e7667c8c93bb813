WITH ${parsed_raw_records},
${gated_quotes},
${verdicts},
${snapshots}
SELECT * EXCLUDE (loads, delivery) FROM snapshots
