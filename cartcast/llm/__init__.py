"""Prepare text for language model training: extract, filter, deduplicate, redact, mix, encode.

Operators take and return DataFrames; see `README.md` in this directory. Nothing else in cartcast
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not cartcast.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
