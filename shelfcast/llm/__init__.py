"""Operators that prepare a text corpus for language-model training."""

import sys

from pyspark import cloudpickle

# Serialize this package's NumPy code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
