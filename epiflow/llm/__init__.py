"""Operators that prepare text for training language models.

Python steps are pickled by value, so executors need the listed Python
packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
