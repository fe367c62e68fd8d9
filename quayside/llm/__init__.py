"""Prepare a text corpus for language model training.

The operators take DataFrames with ``doc_id`` and ``text`` columns. They process each text without
truncation and return no rows for empty input. Other columns are ignored or passed through,
regardless of their names. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
