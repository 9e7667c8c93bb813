WITH ${state_after_weekly_load}
SELECT * EXCLUDE (api_last_updated, volume_rank, etl_extracted_at) FROM final_state
