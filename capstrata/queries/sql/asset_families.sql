WITH RECURSIVE labels AS (SELECT DISTINCT id, symbol, name FROM published_snapshots WHERE id IS NOT NULL),
links AS (SELECT DISTINCT a.id, b.id AS other FROM labels a JOIN labels b USING (symbol, name)),
reach(id, other) AS (
    SELECT id, id FROM labels
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
firsts AS (SELECT id AS other, min(ds) AS first_ds FROM published_snapshots GROUP BY id)
SELECT id, min(other) AS family_id, count(*) AS family_size, min(first_ds) AS family_first_ds
FROM reach JOIN firsts USING (other) GROUP BY id
