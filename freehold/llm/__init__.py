"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

This package is pickled by value and shipped with tasks, so executors only need its third-party dependencies installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
