"""Operators that turn a table of texts into training data for language models.

Nothing else in the library depends on this subpackage. Its task code travels with the tasks, so
executors need NumPy, PyArrow, xxhash and tokenizers, but no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
