"""Text preprocessing for language models: filtering, deduplication, scoring, encoding and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Spark handles
partitioning, shuffles and joins; within each task, NumPy processes Arrow batches of bounded size.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
