"""Turn warehouse tables into vector records with Spark, keep them current and search them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need only PySpark, NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
