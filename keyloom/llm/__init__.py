"""Text corpus preparation for language model training: filtering, deduplication, search, tokenisation and manifests.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Only the manifest reads other
columns, and only those specified in its layout, so extra columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
