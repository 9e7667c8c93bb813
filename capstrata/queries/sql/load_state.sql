WITH ${loadable_runs},
loaded AS (SELECT *, TIMESTAMPTZ '2026-01-02 18:00:00+00' AS loaded_at FROM loadable),
${final_state}
SELECT * FROM final_state
