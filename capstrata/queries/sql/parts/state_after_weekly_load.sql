${parsed_raw_records},
${gated_quotes},
${verdicts},
${snapshots},
loaded AS (SELECT *, TIMESTAMPTZ '2026-01-02 18:00:00+00' AS loaded_at FROM snapshots WHERE loads),
${final_state}
