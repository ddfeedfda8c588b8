"""Next-hour availability forecasts: preparation, training, evaluation, scoring and monitoring."""

import sys

from pyspark import cloudpickle

# Pickle the tree training code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
