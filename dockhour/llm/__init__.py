"""Prepare text for training language models: filter, deduplicate, scan, mix and tokenize.

Task code is pickled by value, so executors need NumPy, pandas, PyArrow, regex and xxhash
installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
