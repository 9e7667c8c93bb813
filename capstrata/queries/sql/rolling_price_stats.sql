SELECT b.ds, b.id, count(*) AS n_obs, avg(a.current_price) AS avg_price, min(a.current_price) AS min_price,
       max(a.current_price) AS max_price, stddev_samp(a.price_change_pct_24h) AS change_stddev
FROM published_snapshots b JOIN published_snapshots a ON a.id = b.id AND a.ds BETWEEN b.ds - 90 AND b.ds
GROUP BY b.ds, b.id
