total_volume DESC NULLS LAST, id NULLS FIRST, src_pos
