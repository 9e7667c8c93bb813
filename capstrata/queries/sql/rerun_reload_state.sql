WITH ${both_deliveries},
${verdicts},
${snapshots},
loaded AS (
    SELECT * EXCLUDE (etl_extracted_at),
           CASE delivery WHEN 1 THEN TIMESTAMPTZ '2026-01-02 18:00:00+00' ELSE TIMESTAMPTZ '2026-01-09 18:00:00+00' END
               AS loaded_at,
           loaded_at AS etl_extracted_at
    FROM snapshots WHERE loads
),
${final_state}
SELECT * EXCLUDE (api_last_updated, volume_rank, subset) FROM final_state
