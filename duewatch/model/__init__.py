"""Training, persistence, scoring and score explanations for the boosted-tree model."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so they are shipped with their tasks. Executors
# then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
