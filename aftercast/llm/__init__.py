"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and web archives.

Documents are rows with ``doc_id`` and ``text`` columns. Throughout this package, null text is treated as empty,
ids may be null or duplicated, and other columns are never read.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
