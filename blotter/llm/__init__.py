"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning and shuffles; within a task, NumPy and Arrow process whole batches.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow installed but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
