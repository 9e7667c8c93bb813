"""Batch jobs. Each reads DataFrames, writes to a ``Warehouse`` and is safe to rerun."""
