WITH ${history},
lists AS (
    SELECT id, run_no, row_number() OVER (PARTITION BY ds ORDER BY total_volume DESC, id)::INT AS place
    FROM history WHERE total_volume IS NOT NULL QUALIFY place <= 50
)
SELECT ds, id, CASE WHEN prev_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'left' ELSE 'stayed' END AS status,
       place, prev_place
FROM lists FULL JOIN (SELECT id, run_no + 1 AS run_no, place AS prev_place FROM lists) USING (id, run_no)
JOIN calendar USING (run_no) WHERE run_no > 1
