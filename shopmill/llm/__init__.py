"""Jobs that turn a text corpus into training data for language models.

They read a DataFrame of documents with at least `doc_id` and `text`. The rest of the library does
not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
