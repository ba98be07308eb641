"""Preparing text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
