"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with a ``text`` column and, where order or identity
matters, an integer ``doc_id``. Other columns pass through unchanged, unless they share a name with
one of the operator's output columns, in which case they are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
