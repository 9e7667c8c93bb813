"""Analytics on the processed zone. All take published snapshots with one row per run and asset."""
