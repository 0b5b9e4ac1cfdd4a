"""Property-listing analytics on PySpark: from stored web pages to maps and price models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
