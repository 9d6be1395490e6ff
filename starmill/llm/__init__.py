"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- Every input row is returned once, with the operator's output columns added. Empty input produces an empty result.
- Other columns pass through, including nulls. An output column overwrites an input column with the same name.
- Null text is treated as an empty string, and long text is never truncated.
- Deduplication keeps the copy with the smallest ``doc_id``. Null IDs sort last, and ties between different texts
  with the same ID are broken deterministically.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
