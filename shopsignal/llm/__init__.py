"""Preparing text corpora for language-model training: filtering, linking, mixing, counting, scoring.

Functions that run on executors are shipped by value, so worker processes need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
