"""Operators that prepare text for training language models.

Text operators read the ``doc_id`` and ``text`` columns. IDs may be null or duplicated: each row is
a separate document, and null text is treated as empty. Other columns are ignored regardless of
name, except that filters and sharding pass them through unchanged. Empty input gives empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
