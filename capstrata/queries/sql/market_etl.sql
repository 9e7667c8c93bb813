WITH ${state_after_weekly_load}
SELECT * FROM final_state
