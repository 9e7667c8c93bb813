loadable AS (
    SELECT * FROM published_snapshots
    WHERE ds NOT IN (SELECT ds FROM published_snapshots WHERE ${breaks_limits} OR length(subset) > 10)
)
