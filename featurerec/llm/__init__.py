"""Operators that prepare web pages and documents as training data for language models.

All operators follow these conventions; see each docstring for operator-specific behavior:

* Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
* Texts are never truncated, regardless of length.
* Reports return only their own columns and filters preserve the input schema, so extra columns cannot collide.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
