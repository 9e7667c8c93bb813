WITH seen AS (SELECT id, max(ds) AS last_seen FROM published_snapshots GROUP BY id)
SELECT id, etl_run_id, market_cap, last_seen,
       (SELECT count(DISTINCT ds) FROM published_snapshots WHERE last_seen IS NULL OR ds > last_seen)::INT AS runs_missed
FROM asset_state LEFT JOIN seen USING (id)
WHERE last_seen IS NULL OR last_seen < (SELECT max(ds) FROM published_snapshots)
