"""Operators for preparing text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Task functions travel by value, so executors need numpy, pyarrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
