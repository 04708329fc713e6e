"""Training data preparation: deduplication, filtering, decontamination, mixing and formatting."""

import sys

from pyspark import cloudpickle

# Pickle the array code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
