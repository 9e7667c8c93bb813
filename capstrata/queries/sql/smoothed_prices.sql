WITH RECURSIVE numbered AS (
    SELECT id, ds, row_number() OVER (PARTITION BY id ORDER BY ds)::INT AS obs_no, current_price
    FROM published_snapshots WHERE id IS NOT NULL
),
smoothed AS (
    SELECT *, current_price AS smoothed_price FROM numbered WHERE obs_no = 1
    UNION ALL
    SELECT b.*, 0.2::DOUBLE * b.current_price + 0.8::DOUBLE * a.smoothed_price
    FROM smoothed a JOIN numbered b ON b.id = a.id AND b.obs_no = a.obs_no + 1
)
SELECT * FROM smoothed
