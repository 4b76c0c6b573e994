"""Operators that prepare a text corpus for language model training.

Each operator takes and returns DataFrames, and ``queries`` applies them to a directory of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
