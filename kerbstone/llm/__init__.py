"""Text corpus preparation for language model training: filter, deduplicate, search, mix and pack.

Each operator documents its required input columns. Other columns are ignored or passed through,
and any column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
