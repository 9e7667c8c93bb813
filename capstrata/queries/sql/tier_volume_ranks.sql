WITH ${first_delivery},
${kept}
SELECT ds, src_pos, id, total_volume, tier AS subset, tier_rank AS volume_rank,
       row_number() OVER (PARTITION BY ds ORDER BY tier, tier_rank) AS run_position
FROM kept
