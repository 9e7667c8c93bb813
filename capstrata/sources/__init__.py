"""Readers and writers for input tables, the warehouse, JSON files, the market service and databases."""
