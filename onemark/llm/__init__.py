"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take and return DataFrames. Those that add columns overwrite any existing column of the
same name and preserve the rest. See README.md in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
