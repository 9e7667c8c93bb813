SELECT ds, subset, ${summary_measures}, (sum(count(*)) OVER (PARTITION BY ds))::BIGINT AS total_records
FROM published_snapshots GROUP BY ds, subset
