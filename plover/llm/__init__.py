"""Operators for large text corpora: filtering, duplicate removal, search, tokens and packing.

Functions of this package run inside Spark tasks. They are shipped with each job, so executors
need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
