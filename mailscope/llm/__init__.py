"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. ``README.md`` in this directory describes each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
