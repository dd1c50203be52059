"""Arpent derives area boundaries, such as postal areas, from points, zones and code registries on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
