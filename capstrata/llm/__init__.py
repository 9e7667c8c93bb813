"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` (long) and ``text`` columns. Unless documented otherwise, an operator
ignores all other columns regardless of name, treats null text as empty, and returns one row per
input row. Duplicate rows and null IDs therefore pass through, and empty input produces empty
output. Text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
