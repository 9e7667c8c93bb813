"""Models trained on market data. All work that scales with the row count runs in Spark."""
