"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
