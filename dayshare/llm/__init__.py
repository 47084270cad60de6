"""Operators that prepare a text corpus for training language models.

All operators share the same input contract (see ``corpus``):

* Documents are keyed by ``doc_id``. Rows with the same id are deduplicated; if they differ, the row
  whose text sorts last is kept. Rows with a null id cannot be referenced and are dropped.
* Null text is treated as empty. Texts are never truncated, regardless of length.
* Other columns never affect the result, regardless of their names, and may be null.
* Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task; executors only need the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
