"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, web pages or
conversations; ``queries`` applies them to whole tables. Task-side Python of
this package is shipped by value, so executors need only pyspark, pyarrow, numpy
and xxhash.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
