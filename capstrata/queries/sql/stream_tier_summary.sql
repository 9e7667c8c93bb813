SELECT ds, subset, ${summary_measures} FROM published_snapshots GROUP BY ds, subset
