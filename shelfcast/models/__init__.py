"""Boosted-tree and linear models for demand and stock pressure."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
