"""Prepare a text corpus for language model training: filtering, deduplication, scoring, mixing and sharding.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- each input row is returned once, including duplicates and rows with null IDs, and empty input gives empty output;
- null text is treated as an empty string, and text is never truncated;
- other columns pass through, except that a result column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
