"""Operators that prepare a corpus of documents for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text``. ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
