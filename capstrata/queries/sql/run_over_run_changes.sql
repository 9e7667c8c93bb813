WITH ${history}
SELECT b.ds, b.id, a.ds AS prev_ds, (b.ds - a.ds)::INT AS days_between,
       b.current_price / a.current_price - 1 AS price_return,
       CASE WHEN a.total_volume > 0 THEN b.total_volume / a.total_volume - 1 END AS volume_return,
       a.volume_rank::BIGINT - b.volume_rank AS rank_gain
FROM history b ASOF LEFT JOIN history a ON b.id = a.id AND b.ds > a.ds
