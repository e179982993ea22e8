"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Operators take and return DataFrames; ``queries`` runs each one on a directory of tables. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
