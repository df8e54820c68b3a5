"""Operators that prepare a text corpus for training a language model.

They take documents with an integer ``doc_id`` and a ``text`` column. Nulls and duplicate rows are
allowed. Operators that add columns replace existing columns of the same name; operators that
filter or repeat rows preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
