"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in ``capstrata.sources.inputs``. Queries that execute a job
do so in isolation: the job writes to a new warehouse in the shared scratch folder using a fixed
clock, and the query returns the stored output. The inputs are never modified.

Queries that can be expressed in SQL have an equivalent in ``sql/<query>.sql``, and the tests compare the two.
"""
