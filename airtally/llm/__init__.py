"""Operators that prepare text corpora for training language models.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a `text`
column, ignores other columns, treats null text as empty, and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
