"""Operators of a training-data pipeline over a table of documents.

Every operator takes a DataFrame with at least `doc_id` and `text`, reads only
the columns it names, and returns a DataFrame. A null text is an empty one.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
