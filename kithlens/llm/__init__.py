"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` columns, and ignore or pass through any other
columns, regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
