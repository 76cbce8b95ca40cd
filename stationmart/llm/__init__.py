"""Operators that prepare a text corpus for language-model training.

Nothing else in the library depends on this subpackage. See `documents` for the contract shared by all operators.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-batch helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
