WITH ${first_delivery},
${verdicts}
SELECT ds, (SELECT count(*) FROM quotes WHERE quotes.ds = verdicts.ds) AS n_rows, verdicts.n_rows AS kept_rows,
       duplicates, bad_prices, passed AS qc_passed
FROM verdicts
