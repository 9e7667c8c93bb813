gate AS (SELECT ds, count(*) AS n_records, bool_and(well_formed AND len(missing) = 0) AS open FROM parsed GROUP BY ds),
quotes AS (SELECT 1 AS delivery, ${quote_columns} FROM parsed WHERE ds IN (SELECT ds FROM gate WHERE open))
