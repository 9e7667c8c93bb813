snapshots AS (
    SELECT zone, loads, delivery, ds, ${snapshot_columns},
           CASE WHEN tier = 'highcap' THEN tier_rank END AS volume_rank,
           CASE WHEN tier = 'highcap' THEN tier END AS subset
    FROM kept JOIN verdicts USING (delivery, ds)
)
