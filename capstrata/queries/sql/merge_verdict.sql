WITH ${staged},
rates AS (
    SELECT *, null_caps * 1000 // n_rows AS tenths_down, null_caps * 1000 % n_rows * 2 - n_rows AS past_half
    FROM staged_counts
),
issues AS (
    SELECT *, tenths_down + (past_half > 0 OR past_half = 0 AND tenths_down % 2 = 1)::INT AS tenths,
           list_filter([
               CASE WHEN duplicates > 0 THEN duplicates || ' duplicate coin IDs' END,
               CASE WHEN bad_prices > 0 THEN 'one or more coins have price <= 0' END,
               CASE WHEN null_caps * 10 > n_rows
                    THEN format('market_cap null rate {}.{}% exceeds 10% threshold', tenths // 10, tenths % 10) END
           ], lambda issue: issue IS NOT NULL) AS qc_issues
    FROM rates
)
SELECT ds, n_rows, duplicates, bad_prices, null_caps / n_rows AS null_cap_rate,
       len(qc_issues) = 0 AS qc_passed, qc_issues
FROM issues
