"""Corpus preparation for language model training: extract, filter, deduplicate and mix.

Spark handles partitioning, shuffles and joins; NumPy processes bounded batches within each task.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and PyArrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
