"""Operators for preparing text corpora as training data.

The functions that run in Python workers travel with their tasks, so the workers need the
libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
