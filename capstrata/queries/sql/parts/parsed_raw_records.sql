records AS (SELECT * FROM raw_records),
${parsed}
