"""Preparing a text corpus for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame with a `text` column, plus `doc_id` where required. Other columns are passed through
regardless of name, except that an operator's output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
