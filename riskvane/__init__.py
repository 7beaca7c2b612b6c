"""Monthly risk regimes from economic time series, on Apache Spark."""

import sys

from pyspark import cloudpickle

from riskvane.rules import Rules
from riskvane.storage.store import Store

__all__ = ["Rules", "Store"]

# Pickle the few Python functions that run inside tasks by value, so executors
# need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
