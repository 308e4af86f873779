"""Build a reconciled general-ledger journal from multi-site point-of-sale exports with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks. The
# package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
