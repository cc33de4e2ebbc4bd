"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
