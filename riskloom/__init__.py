"""Riskloom runs a multi-site clinical risk study on Spark, from delivered files to dashboard extracts."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
