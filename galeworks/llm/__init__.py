"""Text corpus preparation for language models: scoring, filtering, deduplication and mixing.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Documents are processed whole, so each one must fit in a task's memory.
- Each input row, including duplicates, produces one output row; empty input gives empty output.
- An added column replaces any input column of the same name. Other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
