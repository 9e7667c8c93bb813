WITH ${parsed_raw_records}
SELECT ds, src_pos, id, missing FROM parsed WHERE len(missing) > 0
