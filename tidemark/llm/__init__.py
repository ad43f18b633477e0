"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
