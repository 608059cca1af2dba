"""Prepare web pages and documents as training data for language models.

Operators read only the columns they document, so other columns can have any name. Operators that
filter or repeat documents pass all columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
