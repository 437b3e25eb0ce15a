"""Lidar and radar fusion for fleets of moving objects, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's code by value into task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
