"""Streaming queries that incrementally update stored tables.

Late data is never dropped: the final table contents are independent of batching, arrival order and
restarts. There are two patterns. Results that can be updated per key are held in Spark's state
store, and only changed keys are written. When a run must be evaluated as a whole, incoming rows
are logged by date, and each batch reads only the date partitions it affects.

Every entry point returns the started query. Without an ``interval``, the query processes the
available files and stops, which suits a scheduler; with one, such as "5 minutes", it keeps running.
"""
