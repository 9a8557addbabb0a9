"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are never truncated.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- IDs are only passed through. They may be null or non-unique.
- An input column with the same name as an output column is overwritten. Other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
