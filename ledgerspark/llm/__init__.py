"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
