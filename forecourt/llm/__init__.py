"""Prepare a text corpus for training: filtering, deduplication, scoring and tokenisation.

Each operator takes DataFrames and is documented in its own module. Spark partitions and shuffles
the data, and NumPy processes one bounded-size block at a time within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
