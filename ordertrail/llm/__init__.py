"""Text corpus preparation for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so tasks can run its code on executors without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
